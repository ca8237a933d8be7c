"""Sharded passes over the training data, each aggregating partial sums for many models at once."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.columns import seeded_random_key, uniform
from tickfold.models.dataset import Dataset, TrainingStats
from tickfold.operators.grouped import Group
from tickfold.operators.passes import FAN_IN, sum_over_partitions
from tickfold.operators.records import (
    BUNDLE_COLUMNS,
    KeyGroup,
    map_key_groups,
    pack_records,
    unpack_records,
)
from tickfold.runtime import PortableBroadcast, cached, core_count, get_task_limit

# Long passes add shard replicas, up to this maximum, until their tasks reach this target core utilisation.
_MOST_EVENING_LANES, _LEAST_BUSY = 6, 0.9


class ShardJob(Protocol):
    """The per-shard computation for one model in a pass."""

    side: TrainingStats

    def on_shard(self, x: np.ndarray, targets: np.ndarray) -> Any:
        """Return the model's partial sum for a shard's preprocessed rows. The input is never empty."""


class ReducingJob(ShardJob, Protocol):
    """A job whose per-shard results are lists of arrays too large to collect to the driver."""

    def conclude(self, *totals: np.ndarray) -> Any:
        """Compute the final result, as plain values or arrays, from the sums over all shards."""


@dataclass(frozen=True)
class Shards:
    """Training rows partitioned into shards.

    Attributes:
        lanes: The replica count: how many consecutive partitions hold the same shard and split the jobs.
        layout: The record dtype, if rows are packed into binary blocks. Jobs then process a whole partition
            at once, with no per-value conversion. Otherwise each Arrow batch is treated as a shard.
    """

    rows: DataFrame
    n_partitions: int
    lanes: int = 1
    layout: np.dtype | None = None

    @property
    def count(self) -> int:
        """The number of distinct shards."""
        return self.n_partitions // self.lanes

    def total(self, jobs: Sequence[ShardJob]) -> list[np.ndarray | None]:
        """Compute each job's flattened sum over all shards in one Spark job; None if it has no rows in any shard."""
        sums = sum_over_partitions(
            self.rows, self.n_partitions, _run_jobs, (jobs, self.lanes, self.layout)
        )
        return [sums.get(job_id) for job_id in range(len(jobs))]

    def conclusions(self, jobs: Sequence[ReducingJob]) -> list[Any]:
        """Tree-reduce each job's per-shard sums in a deterministic order and finalise its result on an executor."""
        spark = self.rows.sparkSession
        n_replicas = self.lanes
        stride = FAN_IN * math.ceil(self.count / FAN_IN)
        jobs_bc = PortableBroadcast(spark, jobs)
        layout = self.layout

        def to_batch(job_id: int, part_id: int, value: Any) -> pa.RecordBatch:
            return pa.record_batch(
                {"key": [job_id * stride + part_id], "bundle": [pickle.dumps(value, 5)]}
            )

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_id = TaskContext.get().partitionId() // n_replicas
            return (
                to_batch(job_id, shard_id, sums)
                for job_id, sums in _run_jobs(
                    batches, (jobs_bc.value, n_replicas, layout)
                )
            )

        def sum_partials(
            key_groups: Iterator[KeyGroup],
        ) -> Iterator[tuple[int, int, list[np.ndarray]]]:
            for parent_key, children in groupby(
                key_groups, key=lambda key_group: key_group[0] // FAN_IN
            ):
                buffers = (
                    bundle.as_buffer()
                    for _, columns in children
                    for column in columns
                    for bundle in column
                )
                yield *divmod(parent_key, stride // FAN_IN), _added(
                    map(pickle.loads, buffers)
                )

        def merge(key_groups: Iterator[KeyGroup]) -> Iterator[pa.RecordBatch]:
            return (to_batch(*partial) for partial in sum_partials(key_groups))

        def finalise(key_groups: Iterator[KeyGroup]) -> Iterator[pa.RecordBatch]:
            return (
                to_batch(job_id, 0, jobs_bc.value[job_id].conclude(*totals))
                for job_id, _, totals in sum_partials(key_groups)
            )

        partials_df, n_parts = (
            self.rows.mapInArrow(compute_partials, BUNDLE_COLUMNS),
            self.count,
        )
        while True:
            n_parts = math.ceil(n_parts / FAN_IN)
            group_key = F.expr(
                f"key div {stride} * {n_parts} + key % {stride} div {FAN_IN}"
            )
            n_tasks = min(len(jobs) * n_parts, core_count(spark))
            partials_df = map_key_groups(
                partials_df,
                n_tasks,
                merge if n_parts > 1 else finalise,
                BUNDLE_COLUMNS,
                group_key,
            )
            if n_parts == 1:
                results = [
                    pickle.loads(bundle) for _, bundle in sorted(partials_df.collect())
                ]
                jobs_bc.release()
                return results


def scan_shards(data: Dataset) -> Shards:
    """Use the training rows' existing partitions as shards, avoiding a shuffle for a single pass of simple sums."""
    train_df = data.training_rows().drop("row_id")
    return Shards(train_df, train_df.rdd.getNumPartitions())


def shuffle_into_shards(
    data: Dataset, n_jobs: int, least: int, long_passes: bool = False
) -> AbstractContextManager[Shards]:
    """Randomly repartition the training rows into ``least`` or more shards of bounded size, cached for reuse.

    Sharding depends only on the data, not on the cluster size. Spare cores run other jobs on shard replicas. With
    ``long_passes``, where compute far outweighs the read cost, replicas also fill cores idle in the last task wave.
    """
    spark = data.rows.sparkSession
    n_shards = max(
        least, math.ceil(data.n_training_rows / get_task_limit(spark, "rowsPerShard"))
    )
    n_replicas = choose_replica_count(n_shards, n_jobs, core_count(spark), long_passes)
    return _cache_shards(data, data.training_rows(), n_shards, n_replicas)


def choose_replica_count(
    n_shards: int, n_jobs: int, n_cores: int, long_passes: bool = False
) -> int:
    """Return the number of replicas per shard to distribute the jobs across."""
    min_replicas = max(1, min(n_jobs, n_cores // n_shards))

    def get_utilisation(lanes: int) -> float:
        waves = n_shards * lanes / n_cores
        return min(waves / math.ceil(waves), _LEAST_BUSY)

    return (
        max(
            [min_replicas, *range(min_replicas, min(n_jobs, _MOST_EVENING_LANES) + 1)],
            key=get_utilisation,
        )
        if long_passes
        else min_replicas
    )


def sample_shard(
    data: Dataset, n_jobs: int, size: int
) -> AbstractContextManager[Shards]:
    """Sample about ``size`` training rows into one cached shard, replicated once per core up to ``n_jobs`` times."""
    sample_df = data.training_rows().where(
        uniform(data.seed + 4, "row_id") * data.n_training_rows < size
    )
    return _cache_shards(
        data,
        sample_df,
        1,
        choose_replica_count(1, n_jobs, core_count(sample_df.sparkSession)),
    )


@contextmanager
def _cache_shards(
    data: Dataset, rows: DataFrame, n_shards: int, lanes: int
) -> Iterator[Shards]:
    layout = np.dtype(
        [("features", "f8", (data.n_features,)), ("label", "f8"), ("fold", "i8")]
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(Group, batches):
            records = np.empty(len(batch), layout)
            for name in layout.names:
                records[name] = batch[name]
            yield pa.record_batch({"block": pack_records(records, np.zeros(1, int))})

    shuffle_key = seeded_random_key(data.seed + 1, "row_id")
    first_partition = F.pmod(shuffle_key, F.lit(n_shards)).cast("int") * lanes
    sharded_df = (
        rows.withColumn(
            "partition",
            F.explode(F.sequence(first_partition, first_partition + lanes - 1)),
        )
        .repartitionById(n_shards * lanes, "partition")
        .sortWithinPartitions(shuffle_key)
    )
    with cached(
        sharded_df.select(*layout.names).mapInArrow(pack_blocks, "block binary")
    ) as cached_df:
        yield Shards(cached_df, n_shards * lanes, lanes, layout)


def _added(partials: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    return reduce(lambda acc, partial: list(map(np.add, acc, partial)), partials)


def _run_jobs(
    batches: Iterator[pa.RecordBatch],
    state: tuple[Sequence[ShardJob], int, np.dtype | None],
) -> Iterator[tuple[int, Any]]:
    jobs, n_replicas, layout = state
    shards = (
        map(Group, batches)
        if layout is None
        else [unpack_records((batch["block"] for batch in batches), layout)]
    )

    def get_fold(job_id: int) -> int:
        return jobs[job_id].side.fold

    assigned_job_ids = sorted(
        range(TaskContext.get().partitionId() % n_replicas, len(jobs), n_replicas),
        key=get_fold,
    )
    job_ids_by_fold = [
        list(job_ids) for _, job_ids in groupby(assigned_job_ids, get_fold)
    ]
    for shard in shards:
        for job_ids in job_ids_by_fold:
            x, targets = jobs[job_ids[0]].side.prepared(shard)
            if len(x):
                yield from (
                    (job_id, jobs[job_id].on_shard(x, targets)) for job_id in job_ids
                )
