"""Data-parallel stochastic gradient descent with model averaging after each epoch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.operators.passes import sum_over_partitions
from tickfold.runtime import materialize

# Updates the weights in place on one shard for the given epoch, and returns the shard's weight in the average.
LocalTrainFn = Callable[[list[np.ndarray], pa.Table, int, np.random.Generator], float]


def train_on_shards(
    examples: DataFrame,
    weights: list[np.ndarray],
    train_fn: LocalTrainFn,
    *,
    n_shards: int,
    epochs: int,
    seed: int,
    bulky: bool = False,
) -> list[np.ndarray]:
    """Train for ``epochs`` passes over ``examples`` and return the weights, unchanged if the input is empty.

    The hash in column ``draw`` determines each example's shard and sort order, so the model depends on
    the data and seed but not on input partitioning or the cluster. Only weights are collected to the
    driver. If ``bulky`` is set, they are aggregated before being collected.
    """
    shard_id = F.pmod("draw", F.lit(n_shards)).cast("int")
    sharded_df = materialize(
        examples.repartitionById(n_shards, shard_id).sortWithinPartitions("draw")
    )

    def train_shard(
        batches: Iterator[pa.RecordBatch], state: tuple
    ) -> Iterator[tuple[int, np.ndarray]]:
        initial_weights, epoch = state
        if batches := list(batches):
            local_weights = [array.copy() for array in initial_weights]
            rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
            shard_weight = train_fn(
                local_weights, pa.Table.from_batches(batches), epoch, rng
            )
            yield -1, np.array([shard_weight], np.float64)
            yield from (
                (i, np.float64(shard_weight) * array)
                for i, array in enumerate(local_weights)
            )

    for epoch in range(epochs):
        totals = sum_over_partitions(
            sharded_df, n_shards, train_shard, (weights, epoch), bulky
        )
        if not totals or totals[-1][0] == 0:
            break
        weights = [
            (totals[i] / totals[-1]).reshape(prev.shape).astype(prev.dtype)
            for i, prev in enumerate(weights)
        ]
    return weights
