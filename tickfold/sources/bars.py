"""Deduplicate and validate raw price fetches into one bar per symbol and trading session."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.functions.columns import finite_or_null, positive_or_null
from tickfold.runtime import core_count, get_task_limit
from tickfold.sources.tables import read_table

# Default end date for trailing periods.
REPORTING_DATE = date(2025, 12, 31)

BAR_KEY = ("symbol", "ts")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")
BAR_COLUMNS = (*PRICE_COLUMNS, "dividends", "stock_splits")

# A symbol is skewed if its fetches exceed this fraction of the per-task limit.
# The maximum caps how many skewed symbols are listed in a scan filter.
_CROWDED_SHARE, _MAX_CROWDED = 0.1, 200


def filter_trailing_period(
    df: DataFrame, period: str = "max", as_of: date | None = None
) -> DataFrame:
    """Filter to the trailing ``period`` (e.g. '6mo', '1y', '5y' or 'max') ending on ``as_of``."""
    if period == "max":
        return df if as_of is None else df.where(F.col("ts") <= as_of)
    period_match = re.fullmatch(r"([1-9][0-9]*)(y|mo)", period)
    if period_match is None:
        raise ValueError(
            f"unknown period {period!r}: use a form such as '6mo', '1y', '5y' or 'max'"
        )
    months = int(period_match[1]) * (12 if period_match[2] == "y" else 1)
    end = F.lit(as_of or REPORTING_DATE)
    return df.where((F.col("ts") > F.add_months(end, -months)) & (F.col("ts") <= end))


def since(df: DataFrame, start: date | None) -> DataFrame:
    """Return rows on or after ``start``, or all rows if it is None."""
    return df if start is None else df.where(F.col("ts") >= start)


def deduplicate_fetches(raw_df: DataFrame) -> DataFrame:
    """Return the latest fetch for each (symbol, ts), replacing non-finite doubles with null.

    Uses an aggregate instead of a window so that partial aggregation reduces repeated fetches
    before the shuffle. The result has at most one row per symbol and calendar day, a bound that
    every per-symbol window and grouping relies on.
    """

    def get_latest_value(name: str) -> Column:
        value = F.max_by(name, "fetched_at")
        return (value if name == "volume" else finite_or_null(value)).alias(name)

    return raw_df.groupBy("symbol", "ts").agg(
        *map(get_latest_value, BAR_COLUMNS), F.max("fetched_at").alias("fetched_at")
    )


def deduplicate_fetches_partitioned(raw_df: DataFrame, n_partitions: int) -> DataFrame:
    """Deduplicate a large input like :func:`deduplicate_fetches`, in one shuffle that partitions and sorts by symbol."""
    return _deduplicate_sorted_fetches(
        _deduplicate_skewed_symbols(raw_df).repartition(n_partitions, "symbol")
    )


def estimate_bar_partitions(bars: DataFrame) -> int:
    """Count stored bars and return a suitable partition count: either 1 or a multiple of the core count."""
    spark = bars.sparkSession
    n_partitions = math.ceil(bars.count() / get_task_limit(spark, "barsPerTask"))
    n_cores = core_count(spark)
    return n_cores * math.ceil(n_partitions / n_cores) if n_partitions > 1 else 1


def has_valid_close() -> Column:
    """Check whether a bar's close is finite and positive."""
    return positive_or_null("close_price").isNotNull()


def rejection_reason() -> Column:
    """Return the reason a deduplicated row fails validation, or null if it is a valid bar."""
    close = finite_or_null("close_price")
    return F.when(close.isNull(), "close_missing_or_not_finite").when(
        close <= 0, "close_not_positive"
    )


def read_latest_fetches(
    spark: SparkSession,
    data_dir: str,
    period: str = "max",
    as_of: date | None = None,
    start: date | None = None,
    symbols: Sequence[str] | None = None,
    least_tasks: int = 1,
) -> DataFrame:
    """Read the latest fetch of each requested bar, valid or not. All filters are pushed down to the scan.

    Inputs above the per-task limit are returned partitioned and sorted by symbol, so windows need no further shuffle.
    If ``least_tasks`` is greater than 1, the result is partitioned by symbol regardless of size.
    """
    raw_df = since(
        filter_trailing_period(
            read_table(spark, data_dir, "daily_bars"), period, as_of
        ),
        start,
    )
    raw_df = (
        raw_df if symbols is None else raw_df.where(F.col("symbol").isin(list(symbols)))
    )
    if (n_partitions := estimate_bar_partitions(raw_df)) > 1:
        return deduplicate_fetches_partitioned(raw_df, max(n_partitions, least_tasks))
    return (
        deduplicate_fetches(raw_df)
        if least_tasks == 1
        else deduplicate_fetches(raw_df).repartition(least_tasks, "symbol")
    )


def read_bars(
    spark: SparkSession,
    data_dir: str,
    period: str = "max",
    as_of: date | None = None,
    start: date | None = None,
    symbols: Sequence[str] | None = None,
    least_tasks: int = 1,
) -> DataFrame:
    """Read the valid bars. If the latest fetch is invalid, the bar is dropped with no fallback to an older fetch."""
    return read_latest_fetches(
        spark, data_dir, period, as_of, start, symbols, least_tasks
    ).where(has_valid_close())


def _deduplicate_skewed_symbols(raw_df: DataFrame) -> DataFrame:
    """Deduplicate symbols with enough fetches to overload a task, passing the other rows through."""
    skew_threshold = _CROWDED_SHARE * get_task_limit(raw_df.sparkSession, "barsPerTask")
    skewed_symbols = [
        symbol
        for symbol, _ in raw_df.groupBy("symbol")
        .count()
        .where(F.col("count") > skew_threshold)
        .take(_MAX_CROWDED)
    ]
    if not skewed_symbols:
        return raw_df
    if len(skewed_symbols) == _MAX_CROWDED or None in skewed_symbols:
        return deduplicate_fetches(raw_df)
    is_skewed = F.col("symbol").isin(skewed_symbols)
    return raw_df.where(~is_skewed | F.col("symbol").isNull()).unionByName(
        deduplicate_fetches(raw_df.where(is_skewed))
    )


def _deduplicate_sorted_fetches(raw_df: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_fetches`, with a sorted per-symbol window instead of hashing all bars."""
    fetch_window = Window.partitionBy("symbol").orderBy("ts", "fetched_at")
    ts = F.col("ts")
    is_superseded = F.when(
        ts.isNull(), F.lead(ts.isNull()).over(fetch_window)
    ).otherwise(F.lead(ts).over(fetch_window) == ts)
    latest_df = raw_df.withColumn("_superseded", is_superseded).where(
        ~F.col("_superseded").eqNullSafe(True)
    )

    def clean_column(name: str) -> Column:
        return F.when(
            F.col("fetched_at").isNotNull(),
            F.col(name) if name == "volume" else finite_or_null(name),
        ).alias(name)

    return latest_df.select(*BAR_KEY, *map(clean_column, BAR_COLUMNS), "fetched_at")
