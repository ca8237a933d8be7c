"""Deterministic hash-based sampling, so that reruns and task retries give the same results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, id_column: str, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows with the smallest hashed sample keys, or all rows if there are fewer.

    Rows are prefiltered within each partition, so only about twice ``size`` reach the final top-k task.
    """
    sample_key = uniform(seed, id_column, F.lit("sample"))
    return (
        df.where(sample_key * df.count() <= 2 * size + 64)
        .orderBy(sample_key)
        .limit(size)
    )
