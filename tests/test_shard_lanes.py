"""Test that shard replication keeps all cores busy in long training passes without changing the models."""

import math

import numpy as np
import pytest

from tests.running import task_limits
from tickfold.models import network
from tickfold.models.dataset import Dataset
from tickfold.models.shards import choose_replica_count


@pytest.mark.parametrize("n_shards", [4, 7, 13, 18, 107])
def test_last_task_wave_of_long_pass_leaves_few_cores_idle(n_shards):
    n_waves = n_shards * choose_replica_count(n_shards, 120, 12, long_passes=True) / 12
    assert n_waves / math.ceil(n_waves) >= 0.9
    assert choose_replica_count(n_shards, 1, 12, long_passes=True) == 1


def test_extra_shard_replicas_do_not_change_network_weights(spark, monkeypatch):
    df = spark.range(300).selectExpr(
        "id AS row_id", "array(sin(id), cos(id)) AS features", "sin(id) AS label"
    )
    data = Dataset.whole(df, 2, classifies=False)
    param_grid = {"hidden": [(3,), (4,)], "max_epochs": [2]}
    monkeypatch.setattr("tickfold.models.shards.core_count", lambda _: 2)

    def fit_weights():
        with task_limits(spark, rowsPerShard=60):
            return np.concatenate(
                [
                    model.weights
                    for model in network.NetworkSearch(data, param_grid).refit_all()
                ]
            )

    expected = fit_weights()
    monkeypatch.setattr(network, "_STEPS_IN_LONG_PASS", 0)
    np.testing.assert_array_equal(fit_weights(), expected)
