"""Tuned models generalise to held-out rows, and held-out rows never leak into training.

All tests but one use reduced forest and network grids to keep the runtime short.
"""

import math

import numpy as np
import pytest
from tests.frames import collect
from tests.running import task_limits
from tickfold.functions import metrics
from tickfold.models.dataset import Dataset
from tickfold.models.forest import ForestSearch
from tickfold.models.linear import LogisticSearch
from tickfold.models.mllib import FeatureScaler
from tickfold.models.network import NetworkSearch
from tickfold.models.search import expand_grid, find_best_index
from tickfold.models.svm import SvmSearch
from tickfold.plans import custom_search
from tickfold.runtime import run_concurrently, create_local_df

FOREST_GRID = {"n_trees": [20, 40], "max_depth": [None, 3]}
NETWORK_GRID = {
    "hidden": [(100,)],
    "optimiser": ["adam", "sgd"],
    "max_epochs": [100],
    "early_stopping": [True],
}
FAMILY_GRIDS = {
    "forest": {"n_trees": [25], "criterion": ["absolute_error"], "min_leaf": [5]},
    "network": NETWORK_GRID,
}

SCREENINGS = "screenings WHERE label IN (0, 1)"
PROGRESSIONS = "progressions WHERE isfinite(label)"
SPECIMENS = "specimens WHERE label IS NOT NULL"
GLYPHS = (
    "glyphs WHERE label IS NOT NULL AND len(pixels) = 64 AND list_count(pixels) = 64"
)


@pytest.fixture(scope="module", params=["odd_dir", "learning_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_custom_pipelines_are_tuned_on_custom_metrics(spark, odd_dir):
    report = collect(custom_search.custom_model_grid_search(spark, odd_dir))
    for experiment in custom_search.example_experiments():
        rows = report[
            (report["experiment"] == experiment.name)
            & (report["metric"] == next(iter(experiment.metrics)))
        ]
        assert rows.query("is_best")["cv_score"].item() == rows["cv_score"].max()
        assert rows["test_score"].dropna().item() > 0.7


def test_distributed_models_learn_without_test_label_leakage(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(3000, 2))
    x[:1000] = x[0]
    in_circle = (np.hypot(*x.T) < 1.15).astype(int)
    is_test = np.arange(3000) >= 2500

    def tune_and_predict(case):
        (search_cls, grid), labels = case
        folds = [None if held_out else i % 3 for i, held_out in enumerate(is_test)]
        schema = "row_id bigint, features array<double>, label int, fold int"
        df = create_local_df(spark, zip(range(3000), x.tolist(), labels, folds), schema)
        tuned = search_cls(Dataset(df, 2, np.array([0, 1]), n_folds=3), grid).tune(
            {"accuracy": metrics.accuracy()}
        )
        return collect(tuned.predictions).sort_values("row_id")["prediction"].to_numpy()

    searches = [
        (LogisticSearch, {}),
        (ForestSearch, {"n_trees": [30], "max_depth": [1, None]}),
        (
            NetworkSearch,
            {"hidden": [(20,)], "learning_rate": [0.02], "max_epochs": [60]},
        ),
        (SvmSearch, {"kernel": ["linear", "radial"]}),
    ]
    with task_limits(spark, regionBytes=8000, rowsPerShard=900):
        cases = [
            (search, labels)
            for labels in (in_circle, in_circle ^ is_test)
            for search in searches
        ]
        baseline, with_flipped_labels = np.split(
            np.array(run_concurrently(spark, tune_and_predict, cases)), 2
        )
    linear_accuracy, *nonlinear_accuracies = (baseline == in_circle)[:, is_test].mean(
        axis=1
    )
    assert linear_accuracy < 0.7 and min(nonlinear_accuracies) > 0.94
    assert (baseline == with_flipped_labels).all()


def test_scaler_uses_training_statistics_and_rejects_missing_columns(spark):
    model = FeatureScaler(["a", "b"]).fit(
        create_local_df(spark, [(1.0, 7.0), (3.0, 7.0)], "a double, b double")
    )
    df = create_local_df(spark, [(5.0, 9.0), (math.nan, None)], "a double, b double")
    assert [list(row.features) for row in model.transform(df).collect()] == [
        [3, 2],
        [0, 0],
    ]
    with pytest.raises(ValueError, match="lacks the columns b"):
        model.transform(df.drop("b"))


@pytest.mark.parametrize("values", [(1e300, 1.0, 2.0), (1.7e308, -1.7e308, 1.7e308)])
def test_scaler_rejects_features_too_large_to_standardise(spark, values):
    with pytest.raises(ValueError, match=r"too large to standardise in columns \[1\]"):
        FeatureScaler(["a", "b"]).fit(
            create_local_df(spark, enumerate(values), "a int, b double")
        )


def test_grids_expand_in_order_and_ties_select_first_candidate():
    assert expand_grid([{"a": [1, 2], "b": [3]}, {"c": [4]}]) == [
        {"a": 1, "b": 3},
        {"a": 2, "b": 3},
        {"c": 4},
    ]
    assert find_best_index([math.nan, 0.5, 0.5]) == 1
