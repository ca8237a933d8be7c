"""Process text with NumPy in size-bounded batches, with vectorised tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickfold.kernels.hashing import scramble
from tickfold.operators.grouped import build_keyed_schema

SLICE_BYTES = 4 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Byte classes for TextBatch.tokens: 0 marks a delimiter, and a run of any other class is a token.
WORD_BYTE_MASK = bytes(byte not in WHITE_SPACE for byte in range(256))
# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TextBatch:
    """Byte strings in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> TextBatch:
        """Return a batch with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.offsets)

    def codes(self, byte_classes: bytes | None = None) -> np.ndarray:
        """Return the bytes as a uint8 array, optionally mapped through the 256-entry ``byte_classes`` table."""
        return np.frombuffer(
            self.data.translate(byte_classes) if byte_classes else self.data, np.uint8
        )

    def tokens(self, byte_classes: bytes = WORD_BYTE_MASK) -> TokenSpans:
        """Tokenize the texts into runs of bytes that share a nonzero class."""
        codes = self.codes(byte_classes)
        is_boundary = np.zeros(len(codes) + 1, bool)
        is_boundary[1:-1] = codes[1:] != codes[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & (codes > 0))
        ends = np.flatnonzero(is_boundary[1:] & (codes > 0)) + 1
        return TokenSpans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class TokenSpans:
    """Token spans within ``data``. The tokens of text ``i`` have indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, computed in 8-byte chunks."""
        windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return scramble(
                (windows[starts] << excess_bits)
                + remaining.astype(np.uint64) * GOLDEN_RATIO_64
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_tokens = np.flatnonzero(self.lengths > 8)
        n_extra = (self.lengths[long_tokens] - 1) // 8
        token_idx = np.repeat(long_tokens, n_extra)
        offsets = 8 * expand_spans(np.ones_like(n_extra), n_extra)
        np.add.at(
            hashes,
            token_idx,
            hash_chunks(
                self.starts[token_idx] + offsets, self.lengths[token_idx] - offsets
            ),
        )
        return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, with the total length appended."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) spans into a flat array of the indices they cover."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``bounds``. Empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def iter_slice_bounds(lengths: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return (start, end) row ranges of total length about ``limit``. Only a range's last row can overshoot it."""
    _, starts = np.unique(lengths_to_offsets(lengths)[:-1] // limit, return_index=True)
    return zip(starts.tolist(), [*starts[1:].tolist(), len(lengths)])


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes of ``column``, which holds text or 32-bit integer lists."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            lengths = pc.list_value_length(values)
            limit = size // 4
        else:
            lengths, limit = pc.binary_length(values), size
        for start, end in iter_slice_bounds(lengths.fill_null(0).to_numpy(), limit):
            yield batch.slice(start, end - start)
        # Arrow's pool otherwise retains freed memory for the worker's lifetime, so NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES`` unless the session already sets a limit.

    Spark defaults to 64 MiB, and each task holds several times that amount off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def map_texts(
    docs: DataFrame,
    func: Callable[[TextBatch], Mapping[str, Any]],
    output_schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``text`` and return the ``keep`` columns followed by its output columns.

    If ``keep`` is empty, ``func`` may return any number of rows.
    """
    schema = build_keyed_schema(docs, keep, output_schema)
    pa_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=slice_bytes):
            columns = {name: batch[name] for name in keep} | dict(
                func(TextBatch.of(batch["text"]))
            )
            yield pa.record_batch(
                [pa.array(columns[field.name], field.type) for field in pa_schema],
                schema=pa_schema,
            )

    limit_arrow_batches(docs.sparkSession)
    return docs.select(*keep, "text").mapInArrow(map_partition, schema)


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Mapping[str, Any]]],
    output_schema: str,
) -> DataFrame:
    """Flat-map ``func`` over slices of ``docs``. It yields arrays keyed by column name; omitted columns are null."""
    schema = build_keyed_schema(docs, (), output_schema)
    pa_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for columns in func(batch):
                nulls = pa.nulls(len(next(iter(columns.values()))))
                arrays = [
                    pa.array(columns.get(field.name, nulls), field.type)
                    for field in pa_schema
                ]
                yield pa.record_batch(arrays, schema=pa_schema)

    limit_arrow_batches(docs.sparkSession)
    return docs.mapInArrow(map_partition, schema)
