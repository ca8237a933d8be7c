"""Forests, SVMs and networks train consistently regardless of partitioning, and can be saved."""

from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import collect
from tickfold.models import network, shards
from tickfold.models.dataset import NO_FOLD, Dataset
from tickfold.models.network import NetworkSearch
from tickfold.models.svm import SvmSearch
from tickfold.runtime import create_local_df

RNG = np.random.default_rng(11)
X = np.column_stack([RNG.normal(size=(1500, 3)), np.ones(1500)])
X[:300] = X[0]
REGRESSION_TARGETS = X[:, 0] * X[:, 1] + X[:, 2] + 0.5 * RNG.standard_t(3, 1500)
CLASS_LABELS = np.digitize(REGRESSION_TARGETS, [-0.6, 0.6])


def dataset(spark, classifies):
    features = np.where(
        np.add.outer(range(1500), range(0, 28, 7)) % 40 == 0, None, X
    ).tolist()
    schema = f"row_id bigint, features array<double>, label {'int' if classifies else 'double'}, fold int"
    rows = zip(
        range(1500),
        features,
        CLASS_LABELS if classifies else REGRESSION_TARGETS,
        np.arange(1500) % 2,
    )
    return Dataset(
        create_local_df(spark, rows, schema),
        4,
        np.arange(3) if classifies else None,
        n_folds=2,
    )


def collect_sorted_by_row_id(df, column):
    return np.stack(collect(df).sort_values("row_id")[column])


def compute_dual_bound(x, signs):
    """Return a lower bound on the SVM objective for C = 1 by solving the dual to near optimality with SMO."""
    beta = np.zeros(len(x))
    gram = x @ x.T
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    gradient = signs.astype(float)
    while True:
        i = np.where(beta < upper, gradient, -np.inf).argmax()
        gaps = np.where(beta > lower, gradient[i] - gradient, 0).clip(0)
        curvatures = gram[i, i] + gram.diagonal() - 2 * gram[i]
        if gaps.max() < 1e-3:
            return signs @ beta - beta @ gram @ beta / 2
        j = (gaps**2 / curvatures.clip(1e-12)).argmax()
        step = min(
            gaps[j] / max(curvatures[j], 1e-12), upper[i] - beta[i], beta[j] - lower[j]
        )
        beta[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


@pytest.mark.parametrize(
    "least_shards, pool_rows", [(1, 1500), (2, 1500), (19, 1500), (4, 150), (2, 0)]
)
def test_hinge_objective_is_within_tolerance_of_optimum(spark, least_shards, pool_rows):
    data = dataset(spark, classifies=True)
    (model,) = SvmSearch(
        data, {"kernel": ["linear"]}, least_shards=least_shards, pool_rows=pool_rows
    ).refit_all()
    x = model.side.standardised(
        collect_sorted_by_row_id(data.rows, "features").astype(float)
    )
    for label, (*coefs, intercept) in enumerate(model.weights.T):
        signs = np.where(CLASS_LABELS == label, 1, -1)
        objective = (
            np.dot(coefs, coefs) / 2
            + np.maximum(1 - signs * (x @ coefs + intercept), 0).sum()
        )
        assert objective <= 1.001 * compute_dual_bound(x, signs)


@pytest.mark.parametrize(
    "family, grid", [(SvmSearch, {"C": [10.0]}), (NetworkSearch, {"max_epochs": [100]})]
)
def test_weights_are_independent_of_core_count(spark, monkeypatch, family, grid):
    data = dataset(spark, classifies=True)
    model_keys = [(0, 0), (0, NO_FOLD)]
    all_core_models = family(data, grid).models(model_keys)
    monkeypatch.setattr(shards, "core_count", lambda _: 1)
    for actual, expected in zip(family(data, grid).models(model_keys), all_core_models):
        np.testing.assert_array_equal(actual.weights, expected.weights)


def test_svm_pass_returns_only_vectors(spark, monkeypatch):
    sizes, original = [], shards.Shards.total

    def spy_total(self, jobs):
        sums = original(self, jobs)
        paths = (job.path if hasattr(job, "path") else [job.problems] for job in jobs)
        sizes.extend(
            len(job_sums) / sum(len(group.costs) for group in path)
            for job_sums, path in zip(sums, paths)
        )
        return sums

    monkeypatch.setattr(shards.Shards, "total", spy_total)
    monkeypatch.delattr(shards.Shards, "conclusions")
    SvmSearch(
        dataset(spark, classifies=True),
        {},
        n_landmarks=100,
        tolerance=0.02,
        pool_rows=800,
    ).refit_all()
    assert len(sizes) > 3 and max(sizes) < 2 * 101 + 20


def compute_hinge_objectives(model, x, cost):
    """Return the hinge objective for each class, using the landmark kernel matrix for the weight norm."""
    weights = model.weights[:-1]
    intercepts = model.weights[-1]
    norms = np.vecdot(
        weights,
        model.kernel.between(model.landmarks, model.landmarks) @ weights,
        axis=0,
    )
    scores = model.kernel.between(x, model.landmarks) @ weights + intercepts
    return norms / 2 + cost * np.maximum(
        1 - np.where(CLASS_LABELS[:, None] == range(3), 1, -1) * scores, 0
    ).sum(axis=0)


@pytest.mark.parametrize("pool_rows", [1500, 1200])
def test_warm_start_from_another_gamma_matches_cold_start_objective(spark, pool_rows):
    data = dataset(spark, classifies=True)
    grid = {"kernel": ["radial", "polynomial", "sigmoid"], "C": [0.1, 1.0]}
    settings = {
        "n_landmarks": 24,
        "pool_rows": pool_rows,
        "tolerance": 5e-4 if pool_rows == len(X) else 0.02,
    }
    cold_search = SvmSearch(data, {"gamma": ["scale"], **grid}, **settings)
    warm_models = SvmSearch(
        data, {"gamma": ["scale", "auto"], **grid}, **settings
    ).refit_all()
    assert warm_models[0].kernel.gamma > warm_models[-1].kernel.gamma
    x = warm_models[0].side.standardised(
        collect_sorted_by_row_id(data.rows, "features").astype(float)
    )
    for candidate, *models in zip(
        cold_search.candidates, warm_models, cold_search.refit_all()
    ):
        objectives = (
            compute_hinge_objectives(model, x, candidate["C"]) for model in models
        )
        np.testing.assert_allclose(*objectives, rtol=settings["tolerance"])


def test_single_shard_and_multi_shard_networks_agree(spark):
    data = dataset(spark, classifies=False)
    grid = {"hidden": [(20,)], "learning_rate": [0.01], "max_epochs": [300]}
    single, multi = (
        collect_sorted_by_row_id(
            NetworkSearch(data, grid, n_shards).predictions(), "prediction"
        )
        for n_shards in (1, 4)
    )
    assert np.corrcoef(single, multi)[0, 1] > 0.97
    assert np.mean((multi - REGRESSION_TARGETS) ** 2) == pytest.approx(
        np.mean((single - REGRESSION_TARGETS) ** 2), rel=0.1
    )


def test_averaging_shards_once_per_epoch_matches_single_shard_error(spark):
    features = F.array(*(F.hash("id", F.lit(i)) / 2**30 for i in range(3)))
    df = spark.range(108_000).select(
        F.col("id").alias("row_id"), features.alias("features"), F.lit(0).alias("fold")
    )
    df = df.withColumn(
        "label", F.expr("features[0] * features[1] + features[2] + hash(row_id) / 2e9")
    )

    def compute_mse(n_shards):
        grid = {
            "hidden": [(20,)],
            "max_epochs": [12],
            "learning_rate": [0.005],
            "batch_size": [100],
        }
        predictions_df = NetworkSearch(
            Dataset(df, 3, None, n_folds=1), grid, n_shards
        ).predictions()
        return predictions_df.agg(
            F.avg((F.col("prediction") - F.col("label")) ** 2)
        ).first()[0]

    # Each of the 18 shards runs about 250 steps per epoch, which exceeds the target steps per pass.
    assert compute_mse(18) == pytest.approx(compute_mse(1), rel=0.05)


def test_optimiser_state_persists_across_passes_and_refit_uses_all_rows(
    spark, monkeypatch
):
    passes, original = [], shards.Shards.conclusions

    def spy_conclusions(self, jobs):
        passes.append((self.count, *jobs, *original(self, jobs)))
        return [passes[-1][-1]]

    monkeypatch.setattr(shards.Shards, "conclusions", spy_conclusions)
    monkeypatch.setattr(network, "_STEPS_PER_PASS", 10)
    NetworkSearch(
        dataset(spark, classifies=False), {"max_epochs": [15], "early_stopping": [True]}
    ).refit_all()
    refit_passes = [
        (job, states)
        for _, job, (states, _) in passes
        if not job.network.settings.early_stopping
    ]
    assert all(n_shards > 1 for n_shards, *_ in passes)
    # A shard of 375 rows takes four steps per epoch, so each pass runs three epochs.
    assert [job.steps_before for job, _ in refit_passes] == [0, 12, 24, 36, 48]
    for (_, end_states), (next_job, _) in pairwise(refit_passes):
        assert end_states[0, 1:].any(axis=1).all()
        np.testing.assert_array_equal(next_job.states[:, 0], end_states[0])
