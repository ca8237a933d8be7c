"""Helpers for converting Spark and DuckDB results to pandas and comparing them."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickfold.sources.tables import SCHEMAS


def arrow_to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert an Arrow table to pandas with naive UTC timestamps. Reject NaN, which pandas would treat as null."""
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                index, field.name, table[index].cast(pa.timestamp("us"))
            )
        if pa.types.is_floating(field.type):
            assert not pc.any(
                pc.is_nan(table[index])
            ).as_py(), f"{field.name} holds NaN"
    return table.to_pandas()


def collect(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame as a pandas DataFrame."""
    return arrow_to_pandas(df.toArrow())


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return arrow_to_pandas(conn.sql(sql).to_arrow_table())


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    rtol: float = 1e-9,
    atol: float = 1e-12,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within the given tolerances."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_cols = [
        name
        for name in actual
        if "f" in (actual[name].dtype.kind, expected[name].dtype.kind)
    ]
    sort_cols = [name for name in actual if name not in float_cols] + float_cols
    actual, expected = (
        df.sort_values(sort_cols, ignore_index=True) for df in (actual, expected)
    )
    for name in sort_cols:
        if name in float_cols:
            values = (df[name].astype(float) for df in (actual, expected))
            np.testing.assert_allclose(*values, rtol, atol, err_msg=name)
        else:
            pd.testing.assert_series_equal(
                actual[name], expected[name], check_dtype=False
            )
