"""Pack small NumPy records into binary bundles, so Spark shuffles one row per key and task instead of one per record."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUNDLE_COLUMNS = "key bigint, bundle binary"
# A key and an iterator over batches of its bundles.
KeyGroup = tuple[int, Iterator[pa.Array]]


def pack_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialize records into a binary column, beginning a new value at each index in ``starts``."""
    offsets = np.append(starts, len(records)).astype(np.int64) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def unpack_records(columns: Iterable[pa.Array], dtype: np.dtype) -> np.ndarray:
    """Deserialize binary columns into a single array of records."""
    parts = []
    for column in columns:
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
        parts.append(memoryview(data)[offsets[0] : offsets[-1]])
    return np.frombuffer(b"".join(parts), dtype)


def bundle_by_key(keys: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack the records into one :data:`BUNDLE_COLUMNS` row per distinct key."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1))
    return pa.record_batch(
        {
            "key": keys[order][starts].astype(np.int64),
            "bundle": pack_records(records.take(order), starts),
        }
    )


def map_key_groups(
    bundles: DataFrame,
    n_partitions: int,
    func: Callable[[Iterator[KeyGroup]], Iterator[pa.RecordBatch]],
    schema: str,
    dealt_by: Column | None = None,
) -> DataFrame:
    """Repartition by ``dealt_by`` (default: key hash) and stream each partition's groups to ``func`` by ascending key."""

    def iter_key_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.Array]]:
        for batch in batches:
            for key, start, length in zip(
                *np.unique(
                    batch["key"].to_numpy(), return_index=True, return_counts=True
                )
            ):
                yield int(key), batch["bundle"].slice(start, length)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(iter_key_slices(batches), key=lambda item: item[0])
        return func((key, (column for _, column in slices)) for key, slices in groups)

    partition_id = F.pmod(
        F.xxhash64("key") if dealt_by is None else dealt_by, F.lit(n_partitions)
    ).cast("int")
    return (
        bundles.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("key")
        .mapInArrow(process_partition, schema)
    )
