"""Test that random samples have exact sizes, are uniform, and depend only on the seed and row ids."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.frames import assert_same_rows, collect
from tests.running import JobResults
from tickfold.functions.columns import seeded_random_key
from tickfold.operators import quantiles, sampling
from tickfold.operators.sampling import (
    SplitSpec,
    allocate_holdout_quotas,
    with_folds,
    with_random_split,
)
from tickfold.plans import datasets
from tickfold.runtime import create_local_df

ALTERNATE_MASK = partial(datasets.mask_feature_cells, seed=7)


@pytest.fixture(scope="module")
def runs(spark, data_dir):
    jobs = (
        datasets.impute_training_means,
        datasets.stratified_split,
        datasets.mask_feature_cells,
        ALTERNATE_MASK,
    )
    return JobResults(spark, data_dir, jobs)


def cells(features, value_name):
    return features.reset_index().melt(
        "row_id", var_name="feature", value_name=value_name
    )


def test_masking_nulls_about_five_percent_of_cells(runs, data_dir):
    actual, alternate = (
        runs[job].sort_values(["row_id", "feature"])
        for job in (datasets.mask_feature_cells, ALTERNATE_MASK)
    )
    expected = cells(
        brute_force.load_labelled_data(data_dir, "specimens", "true")[0],
        "original_value",
    )
    assert_same_rows(actual[expected.columns], expected)
    np.testing.assert_array_equal(
        actual["masked_value"], actual["original_value"].mask(actual["masked"])
    )
    assert abs(actual["masked"].mean() - 0.05) < 4 * math.sqrt(
        0.05 * 0.95 / len(actual)
    )
    assert (actual["masked"].to_numpy() & alternate["masked"].to_numpy()).mean() < 0.01


def test_imputes_both_splits_with_training_mean(runs, data_dir):
    actual, (features, _) = runs[
        datasets.impute_training_means
    ], brute_force.load_labelled_data(data_dir, "progressions")
    split = actual.groupby("row_id")["split"].first()
    expected = cells(features, "value")
    train_means = features[split == "train"].mean()
    expected = expected.assign(
        n_test=math.ceil(len(features) / 5),
        was_missing=expected["value"].isna(),
        zero_filled=expected["value"].fillna(0),
        split=expected["row_id"].map(split),
        mean_filled=expected["value"].fillna(expected["feature"].map(train_means)),
    )
    assert_same_rows(actual, expected[actual.columns])
    assert (split == "test").sum() == math.ceil(len(features) / 5)


def test_stratified_split_meets_class_quotas(runs):
    actual = runs[datasets.stratified_split]
    n_test = math.ceil(len(actual) / 5)
    assert (actual["split"] == "test").sum() == n_test
    for _, class_rows in actual.groupby("label"):
        n_class_test = (class_rows["split"] == "test").sum()
        assert (set(class_rows["class_rows"]), set(class_rows["class_test_rows"])) == (
            {len(class_rows)},
            {n_class_test},
        )
        assert abs(n_class_test - n_test * len(class_rows) / len(actual)) < 1


def test_holdout_quotas_use_largest_remainder_and_break_ties_by_lowest_label():
    for scale in (0, 10**12):
        assert allocate_holdout_quotas(
            {5: 5 * scale + 3, 2: 5 * scale + 3, 9: 4}, 0.2
        ) == {5: scale, 2: scale + 1, 9: 1}


def reference_fold_assignments(rows, split_spec):
    """Return the expected fold of each row, or -1 for test rows."""
    strata = rows["label"] * split_spec.split_by_class
    quotas = allocate_holdout_quotas(
        strata.value_counts().to_dict(), split_spec.test_share
    )
    draw_ranks = rows.sort_values("draw").groupby(strata).cumcount().sort_index()
    train_rows, folds, n_assigned = (
        rows[draw_ranks >= strata.map(quotas)].sort_values("row_id"),
        {},
        0,
    )
    for _, class_rows in train_rows.groupby(
        train_rows["label"] * split_spec.fold_by_class, sort=False
    ):
        folds |= zip(
            class_rows["row_id"],
            sorted((n_assigned + np.arange(len(class_rows))) % split_spec.n_folds),
        )
        n_assigned += len(class_rows)
    return [folds.get(row_id, -1) for row_id in rows["row_id"]]


@pytest.mark.parametrize("by_class", [(False, False), (False, True), (True, True)])
@pytest.mark.parametrize(
    "n_rows, n_cells", [(30_000, 64), (30_000, 2**16), (7, 1), (1, 1), (0, 1)]
)
def test_histogram_split_and_folds_match_sort_based_reference(
    spark, monkeypatch, by_class, n_rows, n_cells
):
    monkeypatch.setattr(sampling, "CELLS_PER_PASS", n_cells)
    monkeypatch.setattr(sampling, "_FIRST_BITS", 3)
    id_expr = "if(id % 3 = 0, -id * id * id * 99991, id)"
    label_expr = "if(id = 5, 9, least(pmod(hash(id), 9), 2))"
    df = spark.range(n_rows).selectExpr(f"{id_expr} row_id", f"{label_expr} label")
    split_spec = SplitSpec(0.2, 5, 7, *by_class)
    split_df, train_counts = split_spec.apply(
        df.withColumn("draw", seeded_random_key(7, "row_id"))
    )
    actual = collect(split_df)
    assert actual["fold"].fillna(-1).tolist() == reference_fold_assignments(
        actual, split_spec
    )
    assert (actual["fold"].isna() == (actual["split"] == "test")).all()
    assert (
        train_counts
        == (actual.dropna()["label"] * by_class[1]).value_counts().to_dict()
    )


def test_order_statistics_are_exact_with_ties_nans_and_extreme_values(
    spark, monkeypatch
):
    monkeypatch.setattr(quantiles, "CELLS_PER_PASS", 1)
    x = np.random.default_rng(3).standard_cauchy((5000, 4))
    x[:2000, 0], x[::3, 1], x[:, 2], x[:, 3] = 0.25, np.nan, x[:, 2].round(), np.nan
    x[-4:, 0] = 1.7e308, -1.7e308, 5e-324, -5e-324
    sorted_columns = [np.sort(column[~np.isnan(column)]) for column in x.T]
    ranks = [
        np.linspace(0, len(values) - 1, min(len(values), 9)).astype(int)
        for values in sorted_columns
    ]
    df = create_local_df(spark, zip(x.tolist()), "values array<double>").repartition(3)
    for values, column_ranks, actual in zip(
        sorted_columns, ranks, quantiles.compute_order_statistics(df, ranks)
    ):
        np.testing.assert_array_equal(actual.value, values[column_ranks])
        np.testing.assert_array_equal(
            actual.n_less, np.searchsorted(values, values[column_ranks])
        )
        np.testing.assert_array_equal(
            actual.n_less + actual.n_equal,
            np.searchsorted(values, values[column_ranks], "right"),
        )


@pytest.mark.parametrize("n_classes, n_folds", [(3, 7), (1001, 5)])
def test_stratification_meets_quotas_and_balances_folds_for_any_class_count(
    spark, n_classes, n_folds
):
    df = spark.range(20_003).selectExpr(
        "id AS row_id", f"pmod(hash(id), {n_classes}) AS label"
    )
    actual = collect(
        with_folds(with_random_split(df, stratified=True), n_folds, stratified=True)
    )
    fold_counts = pd.crosstab(actual["label"], actual["fold"]).to_numpy()
    test_flags = (actual["split"] == "test").groupby(actual["label"])
    assert fold_counts.shape == (n_classes, n_folds) and fold_counts.sum() == 20_003
    assert (
        np.ptp(fold_counts.sum(axis=0)) <= 1 and np.ptp(fold_counts, axis=1).max() <= 1
    )
    assert (
        test_flags.sum().sum() == 4001
        and (test_flags.sum() - test_flags.size() * 4001 / 20_003).abs().max() < 1
    )


def test_random_split_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(10_001).toDF("row_id")
    baseline, repartitioned = (
        collect(with_random_split(input_df))
        for input_df in (df, df.repartition(3, F.hash("row_id")))
    )
    assert_same_rows(baseline, repartitioned)
    test_ids = baseline.query("split == 'test'")["row_id"]
    assert len(test_ids) == 2001
    assert all(
        abs(np.bincount(buckets)[:10] - 200).max() < 50
        for buckets in (test_ids % 10, test_ids // 1000)
    )


def test_folds_follow_id_order_at_bigint_limits(spark):
    ids = [-(2**63), -1, 2**63 - 3, 2**63 - 2, 2**63 - 1]
    df = create_local_df(spark, zip(reversed(ids)), "row_id bigint")
    assert dict(with_folds(df, 7).collect()) == dict(zip(ids, range(5)))
