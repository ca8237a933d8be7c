"""Tree aggregation for one pass of an iterative fit: tasks emit vectors of bounded size and Spark sums them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.operators.grouped import Columns, Group, apply_per_group, matrix_to_arrow
from tickfold.runtime import PortableBroadcast

# Maximum number of partial results merged by one task.
FAN_IN = 16

# Takes a partition's batches and the broadcast state, and yields (slot, vector) pairs.
PartitionAggregator = Callable[
    [Iterator[pa.RecordBatch], Any], Iterable[tuple[int, np.ndarray]]
]


def sum_vectors(
    partials: DataFrame, keys: Sequence[str], n_parts: int, max_parts: int = FAN_IN
) -> DataFrame:
    """Sum ``vector`` by key with a tree reduction, until at most ``max_parts`` rows remain per key.

    The ``part`` column indexes the ``n_parts`` partial results. No task holds more than
    :data:`FAN_IN` vectors, and the summation order is deterministic.
    """

    def sum_group(group: Group) -> Iterator[Columns]:
        yield {"vector": matrix_to_arrow(group["vector"].sum(axis=0))}

    while n_parts > max_parts:
        regrouped = partials.withColumns(
            {"addend": F.col("part"), "part": F.floor(F.col("part") / FAN_IN)}
        )
        partials = apply_per_group(
            regrouped, [*keys, "part"], "addend", sum_group, "vector array<double>"
        )
        n_parts = math.ceil(n_parts / FAN_IN)
    return partials


def sum_over_partitions(
    df: DataFrame,
    n_partitions: int,
    aggregate_fn: PartitionAggregator,
    state: Any,
    large_vectors: bool = False,
) -> dict[int, np.ndarray]:
    """Apply ``aggregate_fn`` to each of the ``n_partitions`` partitions of ``df`` and sum its vectors by slot.

    ``state`` is broadcast and the totals are collected, so both must scale with the model and not
    with the data. The last few partial sums are merged on the driver, unless ``large_vectors`` is set.
    """
    broadcast_state = PortableBroadcast(df.sparkSession, state)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for slot, vector in _totals(
            aggregate_fn(batches, broadcast_state.value)
        ).items():
            yield pa.record_batch(
                {
                    "slot": [slot],
                    "part": [partition_id],
                    "vector": matrix_to_arrow(vector.ravel()),
                }
            )

    partials = df.mapInArrow(
        aggregate_partition, "slot bigint, part bigint, vector array<double>"
    )
    merged = (
        sum_vectors(partials, ["slot"], n_partitions, 1 if large_vectors else FAN_IN)
        .toArrow()
        .sort_by("part")
    )
    broadcast_state.release()
    vectors = (
        vector.values.to_numpy(zero_copy_only=False) for vector in merged["vector"]
    )
    return _totals(zip(merged["slot"].to_pylist(), vectors))


def _totals(slot_vectors: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    totals = {}
    for slot, vector in slot_vectors:
        totals[slot] = totals.get(slot, np.float64(0)) + vector
    return totals
