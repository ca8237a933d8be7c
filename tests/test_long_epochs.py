"""Tests that optimisations for large shards keep per-step cost constant without changing the trained networks."""

from itertools import islice

import numpy as np
import pytest

from tickfold.kernels import network as kernel
from tickfold.kernels.network import Network, NetworkSettings, StepParams
from tickfold.models.dataset import Dataset
from tickfold.models.network import NetworkSearch
from tickfold.models.shards import Shards

X = np.column_stack([np.random.default_rng(3).normal(size=(299, 2)), np.zeros(299)])
TARGETS = np.eye(2)[(X[:, 0] * X[:, 1] > 0).astype(int)]


def train_networks(settings, epochs):
    """Train two stacked networks and return their state (weights and optimiser moments) and predictions."""
    network = Network(settings, 3, 2, classifies=True)
    rng = np.random.default_rng(0)
    initial_weights = network.initial_weights(rng)
    state = np.zeros((3, 2, len(initial_weights)), np.float32)
    state[0] = initial_weights
    list(
        islice(
            network.train(
                state[0],
                X,
                TARGETS,
                StepParams([0.001, 0.002], [0.001, 0.01]),
                rng,
                state[1:],
            ),
            epochs,
        )
    )
    return state, network.predict(state[0], X + 1)


def waves(spark):
    df = spark.range(300).selectExpr(
        "id AS row_id", "array(sin(id), cos(id)) AS features", "sin(id) AS label"
    )
    return Dataset.whole(df, 2, classifies=False)


def test_constant_input_weights_are_flushed_to_zero_to_avoid_subnormals(monkeypatch):
    def has_subnormals(values):
        return (
            (values != 0) & (np.abs(values) < np.finfo(np.float32).smallest_normal)
        ).any()

    settings = NetworkSettings((8,), "tanh", batch_size=10)
    state, predictions = train_networks(settings, 100)
    assert not has_subnormals(state)
    monkeypatch.setattr(kernel, "_NEGLIGIBLE", 0)
    unflushed_state, expected = train_networks(settings, 100)
    assert has_subnormals(unflushed_state)
    np.testing.assert_array_equal(predictions, expected)


@pytest.mark.parametrize("activation", ["relu", "tanh", "logistic"])
@pytest.mark.parametrize("optimiser", ["adam", "sgd"])
def test_batch_padding_does_not_change_training_results(
    monkeypatch, activation, optimiser
):
    def train_with_threshold(padding_threshold):
        monkeypatch.setattr(kernel, "_LEAST_PADDED", padding_threshold)
        return train_networks(
            NetworkSettings((30, 5), activation, optimiser, batch_size=100), 5
        )[0]

    np.testing.assert_allclose(
        train_with_threshold(0), train_with_threshold(np.inf), atol=1e-6
    )


def test_network_stacks_in_same_fold_convert_and_shuffle_rows_once(spark, monkeypatch):
    jobs, run_jobs = [], Shards.conclusions
    monkeypatch.setattr(
        Shards,
        "conclusions",
        lambda shards, batch: jobs.extend(batch) or run_jobs(shards, batch),
    )
    NetworkSearch(
        waves(spark), {"hidden": [(3,), (4,), (5,)], "max_epochs": [1]}
    ).refit_all()
    converted_row_counts = []
    to_float32 = kernel._single
    monkeypatch.setattr(
        kernel,
        "_single",
        lambda x: converted_row_counts.append(len(x)) or to_float32(x),
    )
    for rows in (X[:100], X[100:]):
        x, targets = rows[:, :2], rows[:, :1]
        assert len([job.on_shard(x, targets) for job in jobs]) == 3
    assert converted_row_counts == [100, 199]


def test_networks_sharing_shuffled_rows_match_individually_trained_networks(spark):
    data = waves(spark)
    base_grid = {"max_epochs": [25], "hidden": [(3,)], "batch_size": [10]}
    grids = [
        base_grid | params
        for params in (
            {},
            {"hidden": [(4,)]},
            {"batch_size": [20]},
            {"early_stopping": [True]},
        )
    ]
    for grid, model in zip(
        grids, NetworkSearch(data, grids, least_shards=8).refit_all(), strict=True
    ):
        (individual_model,) = NetworkSearch(data, grid, least_shards=8).refit_all()
        np.testing.assert_array_equal(model.weights, individual_model.weights)
