"""Tests that whole-table forest training is independent of partitioning and shuffles few rows."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.running import task_limits
from tests.test_whole_table_models import (
    REGRESSION_TARGETS,
    dataset,
    collect_sorted_by_row_id,
)
from tickfold.kernels.trees import ForestSettings, SplitRules
from tickfold.models import forest
from tickfold.models.binning import Binning
from tickfold.models.crowns import BUD, OPEN, UpperTrees
from tickfold.models.dataset import Dataset, TrainingStats
from tickfold.models.forest import ForestSearch
from tickfold.models.histograms import HistogramPass
from tickfold.models.regions import SubtreeRoot, assign_regions


class LocalBinnedTable:
    """In-memory binned rows for running the upper-tree histogram passes without Spark."""

    def __init__(self, labels, x, settings):
        classes = np.unique(labels) if settings.criterion == "gini" else None
        stats = TrainingStats(
            -1, len(x), None, None, 0, 0.0, 1.0, (labels.min(), labels.max()), classes
        )
        self.binning = Binning(
            stats,
            np.zeros((x.shape[1], 8)),
            np.quantile(labels, [0, 0.3, 0.7, 1], method="lower"),
        )
        self.growth = SplitRules.of(
            settings, self.binning.edges, stats.label_range, len(x), 1
        )
        self.rows = np.zeros(len(x), self.binning.layout)
        self.rows["bins"], self.rows["label"], self.rows["draw"] = (
            x,
            labels,
            np.arange(len(x)),
        )
        self.n_counted = 0

    def grown_whole(self):
        rows = np.sort(self.rows, order="label")
        roots = self._roots(BUD)
        (subtrees,) = roots._replace(region=np.zeros(2)).branches(
            0, self.growth, self.binning, rows["bins"], rows
        )
        return subtrees.trees

    def grown_by_histograms(self):
        upper_trees, cached = self._roots(OPEN), []
        while len(upper_trees.open_nodes()):
            hist_pass, cells_by_key = HistogramPass(
                upper_trees, self.growth, self.binning
            ), defaultdict(list)
            partials = [
                hist
                for rows in np.array_split(self.rows, 2)
                for hist in hist_pass.of_rows(rows["bins"], rows)
            ]
            self.n_counted += sum(cells["sums"][:, 0].sum() for cells in partials)
            for keys, cells in cached + [
                (hist_pass.families(cells), cells) for cells in partials
            ]:
                for key in np.unique(keys):
                    cells_by_key[key].append(cells[keys == key])
            split_results = [
                hist_pass.verdict(hist_pass.merged(*parts))
                for parts in cells_by_key.values()
            ]
            splits, label_edges, parent_hists = map(np.concatenate, zip(*split_results))
            cached = [(hist_pass.heirs_families(parent_hists), parent_hists)]
            upper_trees = upper_trees.extended(splits, label_edges, self.growth, 0)
        return upper_trees.trees

    def outcome(self, trees):
        leaves = trees.leaves(np.ascontiguousarray(self.rows["bins"]))
        return np.dstack([trees.value[leaves], trees.size[leaves], trees.depth[leaves]])

    def _roots(self, state):
        return UpperTrees.of_roots(
            range(2), 0, self.binning.n_targets, len(self.rows), state
        )


@pytest.mark.parametrize("labels", ["spread", "rounded", "mostly_equal", "clustered"])
@pytest.mark.parametrize(
    "options", [{"max_features": "all", "bootstrap": False}, {"min_leaf": 7}]
)
def test_histogram_median_trees_match_row_based_trees(labels, options):
    rng = np.random.default_rng(len(labels))
    x = rng.integers(8, size=(4000, 4)) * [1, 1, 1, 0]
    values = (x[:, 0] - 3) * (x[:, 1] > 4) + rng.standard_cauchy(4000)
    values = {
        "spread": values,
        "rounded": values.round(),
        "mostly_equal": np.where(
            rng.random(4000) < 0.3 + 0.05 * x[:, 2], 0.1, abs(values)
        ),
        "clustered": values.round() + 1e-7 * rng.normal(size=4000),
    }[labels]
    table = LocalBinnedTable(
        values, x, ForestSettings("absolute_error", max_depth=5, **options)
    )
    np.testing.assert_array_equal(
        table.outcome(table.grown_by_histograms()), table.outcome(table.grown_whole())
    )


@pytest.mark.parametrize("max_features, share_counted", [("all", 0.5), ("sqrt", 0.95)])
def test_histogram_subtraction_avoids_counting_larger_sibling(
    max_features, share_counted
):
    rng = np.random.default_rng(0)
    x = rng.integers(8, size=(4000, 4))
    settings = ForestSettings(
        "gini", max_depth=6, max_features=max_features, bootstrap=False
    )
    table = LocalBinnedTable(
        (x[:, 0] * x[:, 1] + x[:, 2] + rng.integers(30, size=4000)) // 30, x, settings
    )
    trees = table.grown_by_histograms()
    np.testing.assert_array_equal(
        table.outcome(trees), table.outcome(table.grown_whole())
    )
    assert (
        table.n_counted
        < share_counted * trees.size.sum() * settings.features_per_split(4)
    )


@pytest.mark.parametrize(
    "criteria", [("gini", "entropy"), ("squared_error", "absolute_error")]
)
def test_trees_are_independent_of_region_size_core_count_and_grid_order(
    spark, monkeypatch, criteria
):
    data = dataset(spark, classifies="gini" in criteria)
    grid = {"criterion": criteria, "n_trees": (3, 6), "max_depth": (2, None)}
    grid |= {"min_leaf": (1, 4), "bootstrap": (True, False)}

    def collect_out_of_fold(grid):
        search = ForestSearch(data, grid)
        rows = search.out_of_fold().collect()
        return sorted(
            (search.describe(row.candidate), row.fold, row.label, row.prediction)
            for row in rows
        )

    expected = collect_out_of_fold(grid)
    monkeypatch.setattr("tickfold.models.stands.core_count", lambda _: 3)
    with task_limits(spark, regionBytes=8000):
        assert (
            collect_out_of_fold({name: values[::-1] for name, values in grid.items()})
            == expected
        )


@pytest.mark.parametrize(
    "budget", [{"broadcastBytes": 2500}, {"waveBytesPerCore": 130_000}]
)
def test_training_trees_in_multiple_batches_preserves_scores(
    spark, monkeypatch, budget
):
    data = dataset(spark, classifies=True)
    grid = {"n_trees": [4], "max_depth": [4]}
    expected = collect_sorted_by_row_id(
        ForestSearch(data, grid).predictions(), "probability"
    )
    monkeypatch.setattr(forest, "core_count", lambda _: 1)
    with task_limits(spark, regionBytes=26_400, **budget):
        model = ForestSearch(data, grid).fitted()
    assert model.n_waves == 2 and len(np.unique(expected)) > 50
    np.testing.assert_array_equal(
        collect_sorted_by_row_id(model.score(data.rows), "probability"), expected
    )
    with task_limits(spark, broadcastBytes=0):
        np.testing.assert_array_equal(
            collect_sorted_by_row_id(model.score(data.rows), "probability"), expected
        )


def test_absolute_error_leaves_predict_exact_label_medians(spark):
    grid = {
        "criterion": ["absolute_error"],
        "n_trees": [1],
        "max_depth": [2],
        "bootstrap": [False],
    }
    with task_limits(spark, regionBytes=25_000):
        predictions = collect_sorted_by_row_id(
            ForestSearch(dataset(spark, classifies=False), grid).predictions(),
            "prediction",
        )
    assert len(np.unique(predictions)) == 4
    for value in np.unique(predictions):
        assert value == pytest.approx(
            np.median(REGRESSION_TARGETS[predictions == value]), abs=1e-10
        )


def test_overlapping_subtrees_share_rows_across_folds_and_configs(spark):
    features = F.array(
        *(F.hash("id", F.lit(feature_idx)) / 2**31 for feature_idx in range(9))
    )
    df = spark.range(60_000).select(
        F.col("id").alias("row_id"), features.alias("features"), F.expr("id % 5 fold")
    )
    label_expr = "int(aggregate(features, hash(row_id) / 2e9, (total, value) -> 0.8 * total + value) > 0)"
    data = Dataset(
        df.withColumn("label", F.expr(label_expr)), 9, np.arange(2), n_folds=5
    )
    search = ForestSearch(
        data, {"n_trees": [3], "criterion": ["gini", "entropy"], "min_leaf": [1, 4]}
    )
    with task_limits(spark, regionBytes=1_000_000):
        (tree_batch,) = search._waves(search._forests, range(5))
    sizes = dict(
        tree_batch.routed(search._packed, voting=True)
        .groupBy("key")
        .agg(F.sum(F.length("bundle")))
        .collect()
    )
    # Shuffling rows separately for each of the 60 trees would require 42 copies of the table.
    assert sum(sizes.values()) < 6 * 60_000 * tree_batch.binning.layout.itemsize
    assert max(sizes.values()) <= 1_000_000


def test_subtrees_are_assumed_disjoint_without_a_sample():
    roots = [SubtreeRoot((i % 2,), 400, np.arange(40) + 40 * (i % 2)) for i in range(8)]
    assert assign_regions(roots, 10_000, 0.1, 800, 1).tolist() == [0, 1] * 4
    assert assign_regions(roots, 10_000, 0.0, 800, 1).tolist() == [
        0,
        2,
        0,
        2,
        1,
        3,
        1,
        3,
    ]
    assert len(set(assign_regions(roots, 800, 0.0, 800, 4))) == 4


def test_large_search_creates_multiple_tasks_per_core(spark, monkeypatch):
    monkeypatch.setattr("tickfold.models.stands.core_count", lambda _: 2)
    search = ForestSearch(dataset(spark, classifies=True), {"n_trees": [100]})
    with task_limits(
        spark, regionBytes=search.data.n_training_rows * search._binning.layout.itemsize
    ):
        (tree_batch,) = search._waves(search._forests, range(search.data.n_folds))
    assert tree_batch.n_regions == 6
