"""Scalar and aggregate helpers that turn undefined values into nulls instead of errors."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def finite_or_null(col: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(col) < math.inf, as_column(col))


def positive_or_null(col: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    col = as_column(col)
    return F.when((col > 0) & (col < math.inf), col)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def deviation(col: Column | str, sample: bool = False) -> Column:
    """Return the aggregate standard deviation, forced to exactly 0 when all values are equal.

    Merging partial aggregates leaves a floating-point error that a later division would otherwise amplify.
    """
    stddev = F.stddev_samp(col) if sample else F.stddev_pop(col)
    return stddev * (F.min(col) != F.max(col)).cast("double")


def to_exact_fraction(proportion: float) -> Fraction:
    """Convert a proportion in (0, 1) to its intended exact fraction, so 0.2 of 15 rows is exactly 3."""
    if not 0 < proportion < 1:
        raise ValueError(f"a share must lie between 0 and 1, not {proportion}")
    return Fraction(proportion).limit_denominator(1_000_000)


def ceil_fraction(count: Column, proportion: float) -> Column:
    """Return ``ceil(count * proportion)`` without floating-point representation error."""
    fraction = to_exact_fraction(proportion)
    return F.ceil(count * fraction.numerator / fraction.denominator)


def binarize(probability: Column | str, threshold: float, inclusive: bool) -> Column:
    """Return 1 for probabilities above the threshold (or equal to it if ``inclusive``), else 0. Preserve nulls."""
    probability = as_column(probability)
    return (probability >= threshold if inclusive else probability > threshold).cast(
        "int"
    )


def seeded_random_key(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a 64-bit pseudorandom number that is independent of partitioning."""
    return F.xxhash64(F.lit(seed), *key_cols)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(seeded_random_key(seed, *key_cols), 11) / float(1 << 53)
