"""Helpers for applying NumPy functions to bounded groups and batches of rows through Arrow.

A task function receives a :class:`Group` and returns named arrays. The arrays are broadcast
against each other and flattened into rows, so a scalar or an axis of length 1 is repeated, and
NaN becomes null. Arrow arrays, such as those from :func:`matrix_to_arrow`, are passed through.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]


def arrow_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, with nulls as NaN."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array. A vector becomes a single row."""
    matrix = np.atleast_2d(matrix)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class Group:
    """A batch of rows inside a task. Indexing by column name returns a NumPy vector, or a matrix for an array column."""

    def __init__(self, table: pa.Table | pa.RecordBatch):
        self.table = table

    def __len__(self) -> int:
        return self.table.num_rows

    def __contains__(self, name: str) -> bool:
        return name in self.table.column_names

    def __getitem__(self, name: str) -> np.ndarray:
        column = self.table[name]
        return (
            arrow_to_matrix(column)
            if pa.types.is_list(column.type)
            else column.to_numpy(zero_copy_only=False)
        )

    def first(self, name: str) -> Any:
        """Return the first row's value, for a column that is constant within the group."""
        return Group(self.table.slice(0, 1))[name][0]

    def where(self, mask: np.ndarray) -> Group:
        """Filter the rows by a boolean mask."""
        return Group(self.table.filter(mask))

    def slices(self, size: int) -> Iterator[Group]:
        """Split the rows into chunks of at most ``size``."""
        return (
            Group(self.table.slice(start, size)) for start in range(0, len(self), size)
        )


def build_keyed_schema(
    df: DataFrame, keys: Sequence[str], output_ddl: str
) -> StructType:
    """Build a nullable schema from the ``keys`` of ``df`` followed by the columns in ``output_ddl``."""
    return StructType(
        [df.schema[key] for key in keys] + StructType.fromDDL(output_ddl).fields
    ).toNullable()


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    sort_col: str,
    func: Callable[[Group], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group, sorted by ``sort_col``, and prepend the keys to the ``output_ddl`` columns it yields.

    The caller must ensure that every group is bounded in size. Sorting makes the result independent of the
    order in which rows arrive.
    """
    schema = build_keyed_schema(df, keys, output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for result in func(Group(pa.Table.from_batches(batches).sort_by(sort_col))):
            yield _to_record_batch({**dict(zip(keys, key)), **result}, arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def apply_per_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    sort_col: str,
    func: Callable[[Group, Group], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Like :func:`apply_per_group`, but ``func`` also receives the key's rows from ``right_df``. Either side may be empty."""
    schema = build_keyed_schema(left_df, keys, output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_cogroup(
        key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table
    ) -> pa.Table:
        key_values = dict(zip(keys, key))
        results = func(Group(left.sort_by(sort_col)), Group(right))
        return pa.Table.from_batches(
            [
                _to_record_batch({**key_values, **result}, arrow_schema)
                for result in results
            ],
            arrow_schema,
        )

    # toDF assigns new column IDs, avoiding ambiguous references when both sides derive from the same DataFrame.
    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.toDF(*right_df.columns).groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[[Group], Columns],
    output_ddl: str,
    replacing: Sequence[str] = (),
    size: int = 4096,
) -> DataFrame:
    """Add the ``output_ddl`` columns by applying ``func`` to ``size`` rows at a time, and drop the columns in ``replacing``."""
    retained_cols = [name for name in df.columns if name not in replacing]
    schema = build_keyed_schema(df, retained_cols, output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in Group(batch).slices(size):
                yield _to_record_batch(
                    {
                        **{name: chunk.table[name] for name in retained_cols},
                        **func(chunk),
                    },
                    arrow_schema,
                )

    return df.mapInArrow(process_partition, schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    shape = np.broadcast_shapes(*map(_shape, columns.values()))
    return pa.record_batch(
        [_to_arrow_column(columns[field.name], shape, field.type) for field in schema],
        schema=schema,
    )


def _shape(values: Any) -> tuple[int, ...]:
    if isinstance(values, pa.Array):
        return (len(values),)
    return () if isinstance(values, pa.Scalar) else np.shape(values)


def _to_arrow_column(
    values: Any, shape: tuple[int, ...], data_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.Array):
        return values if values.type == data_type else values.cast(data_type)
    if isinstance(values, pa.Scalar):
        return pa.repeat(values, math.prod(shape))
    column = pa.array(np.ravel(values), data_type, from_pandas=True)
    if len(column) == math.prod(shape):
        return column
    return column.take(
        np.broadcast_to(np.arange(len(column)).reshape(np.shape(values)), shape).ravel()
    )
