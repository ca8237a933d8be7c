"""Returns, labels and rolling features over each symbol's bars.

The input has one row per symbol and session, so window partition size is bounded by the trading calendar.
All operators share the same partitioning and ordering, so chaining them costs one shuffle and one sort.
Windows are measured in bars, not calendar days.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SHORT_HORIZONS = (2, 5, 50, 200, 500)
LONG_HORIZONS = (2, 5, 100, 250, 1000)


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending timestamp."""
    return Window.partitionBy("symbol").orderBy("ts")


def _expanding_window() -> WindowSpec:
    return symbol_window().rowsBetween(Window.unboundedPreceding, 0)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``ret``, the simple close-to-close return; null on the first bar."""
    return bars.withColumn(
        "ret",
        F.try_divide("close_price", F.lag("close_price").over(symbol_window())) - 1,
    )


def with_next_close(bars: DataFrame) -> DataFrame:
    """Add ``next_close``, the close of the symbol's next bar; null on the last bar."""
    return bars.withColumn("next_close", F.lead("close_price").over(symbol_window()))


def with_direction(
    bars: DataFrame,
    name: str = "label",
    flat_is_up: bool = False,
    unknown_as_zero: bool = False,
) -> DataFrame:
    """Add ``next_close`` and a label that is 1 if it exceeds the close (or equals it, with ``flat_is_up``), else 0.

    The last bar's direction is not known yet, so it is null unless ``unknown_as_zero`` is set.
    """
    close = F.col("close_price")
    next_close = F.col("next_close")
    label = (next_close >= close if flat_is_up else next_close > close).cast("int")
    return with_next_close(bars).withColumn(
        name, F.coalesce(label, F.lit(0)) if unknown_as_zero else label
    )


def with_rolling_means(bars: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Add ``mean_<h>``, the mean close of the current and previous h-1 bars; null until h bars exist."""
    block_sums_df, means = _build_window_means(bars, horizons)
    return block_sums_df.select(
        *bars.columns, *(mean.alias(f"mean_{h}") for h, mean in means.items())
    )


def get_horizon_columns(horizons: Sequence[int]) -> list[str]:
    """Return the names of the feature columns that :func:`with_horizon_features` adds."""
    return [name for h in horizons for name in (f"close_ratio_{h}", f"trend_{h}")]


def with_horizon_features(bars: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Add two features per horizon, both null until the window is full and free of look-ahead bias.

    ``close_ratio_<h>`` is the close divided by its h-bar mean. ``trend_<h>`` counts the strict increases
    among the last h changes, which equals the sum of the direction labels of the previous h bars.
    """
    flagged_df = bars.withColumn(
        "_rose", F.col("close_price") > F.lag("close_price").over(symbol_window())
    )
    block_sums_df, means = _build_window_means(
        flagged_df, horizons, _rises=F.count_if("_rose").over(_expanding_window())
    )
    features = {}
    for h, mean in means.items():
        features[f"close_ratio_{h}"] = F.try_divide("close_price", mean)
        features[f"trend_{h}"] = F.col("_rises") - F.lag("_rises", h).over(
            symbol_window()
        )
    return block_sums_df.withColumns(features).select(*bars.columns, *features)


def build_labelled_features(
    bars: DataFrame, horizons: Sequence[int], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the direction label, rolling features and ``extra_columns``, dropping bars with any missing value."""
    features_df = drop_incomplete(with_horizon_features(with_direction(bars), horizons))
    return features_df.select(
        "symbol", "ts", "label", *get_horizon_columns(horizons), *extra_columns
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=None if columns is None else list(columns))


def interpolate_linear(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add ``output_column``, a copy of ``column`` with nulls filled by linear interpolation.

    Distance is measured in rows. Leading nulls are preserved and trailing nulls are forward-filled.
    """
    known_point = F.when(
        F.col(column).isNotNull(), F.struct(F.col(column).alias("value"), "_place")
    )
    # An unbounded following frame is quadratic in Spark, and reversing the order would need another sort.
    next_known = F.expr("lead(_known) IGNORE NULLS").over(symbol_window())
    indexed_df = df.withColumn(
        "_place", F.row_number().over(symbol_window())
    ).withColumn("_known", known_point)
    neighbours_df = indexed_df.withColumns(
        {
            "_before": F.last("_known", ignorenulls=True).over(_expanding_window()),
            "_after": F.coalesce("_known", next_known),
        }
    ).drop("_known")
    prev_point = F.col("_before")
    next_point = F.col("_after")
    fraction = F.try_divide(
        F.col("_place") - prev_point["_place"],
        next_point["_place"] - prev_point["_place"],
    )
    interpolated = (
        prev_point["value"] + (next_point["value"] - prev_point["value"]) * fraction
    )
    return neighbours_df.withColumn(
        output_column, F.coalesce(interpolated, prev_point["value"])
    ).drop("_place", "_before", "_after")


def _build_window_means(
    bars: DataFrame, horizons: Sequence[int], **extra_columns: Column
) -> tuple[DataFrame, dict[int, Column]]:
    """Return the bars with helper columns and ``extra_columns``, plus a rolling mean close expression per horizon.

    A sliding frame would cost h additions per row, and subtracting running totals would lose precision to
    outliers outside the window. Instead, each bar sums a block of the last sqrt(h) closes, and each window
    adds up its full blocks plus the remaining closes. Dividing by a power of two first prevents overflow.
    """
    if min(horizons, default=1) < 1:
        raise ValueError("horizons must be positive numbers of bars")
    max_horizon = max(horizons, default=1)
    block_size = math.isqrt(max_horizon)
    scale = 2.0 ** max_horizon.bit_length()

    def build_mean(horizon: int) -> Column:
        n_covered = horizon - horizon % block_size
        partial_sums = [
            F.lag("_block", offset).over(symbol_window())
            for offset in range(0, n_covered, block_size)
        ]
        if n_covered < horizon:
            partial_sums.append(
                F.sum("_share").over(
                    symbol_window().rowsBetween(1 - horizon, -n_covered)
                )
            )
        return F.when(
            F.col("_count") >= horizon,
            sum(partial_sums[1:], partial_sums[0]) / horizon * scale,
        )

    block_sum = F.sum("_share").over(symbol_window().rowsBetween(1 - block_size, 0))
    helper_columns = {
        "_block": block_sum,
        "_count": F.row_number().over(symbol_window()),
        **extra_columns,
    }
    return bars.withColumn("_share", F.col("close_price") / scale).withColumns(
        helper_columns
    ), {h: build_mean(h) for h in horizons}
