"""Operators that treat the whole market as a single group."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.operators.histories import select_on_dates, pack_histories
from tickfold.operators.panel import Panel
from tickfold.operators.timeseries import with_returns
from tickfold.runtime import materialize

# Blocks are sized for series of about this many dates. Shorter series allow more members per block, up to a cap.
_DATES_PER_BLOCK, _MOST_WIDENING = 1024, 16


def build_market_histories(bars: DataFrame) -> DataFrame:
    """Pack each symbol's returns and materialize the result so the bars are scanned only once."""
    return materialize(pack_histories(with_returns(bars), ["ret"]))


def get_benchmark_calendar(histories: DataFrame, benchmark: str) -> tuple[Column, int]:
    """Return a constant array of the dates on which the benchmark has a return, and its length."""
    return get_full_calendar(histories.where(F.col("symbol") == benchmark))


def get_full_calendar(histories: DataFrame) -> tuple[Column, int]:
    """Return a constant array of the dates on which any symbol has a return, and its length."""
    daily_returns = histories.select("first_ts", F.posexplode("ret")).dropna()
    # Safe to collect: there is at most one row per calendar day.
    dates = sorted(
        ts
        for (ts,) in daily_returns.select(F.date_add("first_ts", "pos"))
        .distinct()
        .collect()
    )
    return F.from_json(F.lit(json.dumps(dates, default=str)), "array<date>"), len(dates)


def align_to_calendar(histories: DataFrame, calendar: Column) -> DataFrame:
    """Align each symbol's ``ret`` array to ``calendar``, with nulls for missing returns."""
    return histories.withColumn("dates", calendar).select(
        "symbol", select_on_dates("ret").alias("ret")
    )


def align_to_benchmark(histories: DataFrame, benchmark: str) -> DataFrame:
    """Align ``ret`` to the benchmark's calendar, keeping only symbols with a return on every date."""
    calendar, n_dates = get_benchmark_calendar(histories, benchmark)
    return align_to_calendar(histories, calendar).where(
        count_returns() == max(n_dates, 1)
    )


def build_rolling_universes(
    histories: DataFrame, calendar: Column, positions: Sequence[int], lookback: int
) -> Panel:
    """Build one group per calendar ``position`` from the symbols with a return on all ``lookback`` preceding dates."""
    window_start = F.col("position") - lookback + 1
    candidates = align_to_calendar(histories, calendar).withColumn(
        "position", F.explode(F.lit(positions).cast("array<int>"))
    )
    eligible = candidates.withColumn(
        "ret", F.slice("ret", window_start, lookback)
    ).where(count_returns() == lookback)
    members = materialize(eligible.select("position", "symbol"))
    member_counts = members.groupBy("position").agg(F.count("*").alias("n_members"))
    calendars = member_counts.withColumn(
        "dates", F.slice(calendar, window_start, lookback)
    )
    widening = min(max(_DATES_PER_BLOCK // lookback, 1), _MOST_WIDENING)
    return Panel.on_calendars(
        members, histories, ["position"], calendars, widening=widening
    )


def count_returns() -> Column:
    """Count the non-null returns in a series."""
    return F.size(F.array_compact("ret"))


def has_variance() -> Column:
    """Check that a series' returns are not all equal, since correlation is undefined for a constant series."""
    return F.array_min("ret") < F.array_max("ret")


def build_market_panel(symbols: DataFrame, histories: DataFrame) -> Panel:
    """Build a single-group panel of ``symbols``, aligned on their common dates."""
    members = materialize(symbols.select(F.lit(0).alias("market"), "symbol"))
    return Panel.line_up(members, histories, ["market"], shared=True)
