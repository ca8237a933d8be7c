"""Jobs that validate raw market data and maintain the stored price table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.runtime import cached, spread
from tickfold.sources.bars import (
    BAR_COLUMNS,
    PRICE_COLUMNS,
    has_valid_close,
    read_bars,
    read_latest_fetches,
    rejection_reason,
)
from tickfold.sources.downloads import (
    to_initial_bars,
    parse_downloads,
    get_rejected_lines,
    compute_price_upserts,
)
from tickfold.sources.portfolios import read_members
from tickfold.sources.store import Outputs
from tickfold.sources.tables import read_table

__all__ = [
    "load_bar_history",
    "load_portfolio_universe",
    "merge_downloads_into_bars",
    "parse_history_downloads",
]


def load_bar_history(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    period: str = "max",
    as_of: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one validated bar per symbol and session, and return the stored table.

    Bars are deduplicated by keeping the latest fetch. Those without a finite, positive close go to
    ``rejected_bars`` with a reason. The rest go to ``bars`` unchanged, except that non-finite
    values become null.
    """
    with cached(
        read_latest_fetches(spark, data_dir, period, as_of, symbols=symbols)
    ) as fetches:
        stored = Outputs(spark, out_dir).write_all(
            bars=fetches.where(has_valid_close()).sortWithinPartitions("ts", "symbol"),
            rejected_bars=fetches.where(~has_valid_close()).withColumn(
                "reason", rejection_reason()
            ),
        )
    return stored["bars"]


def parse_history_downloads(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the price source's CSV responses, and return every data line with its status.

    Writes valid lines to ``parsed_bars``, invalid lines with their raw text to ``rejected_lines``,
    and downloads with no valid bars to ``empty_downloads``.
    """
    outputs = Outputs(spark, out_dir)
    downloads = read_table(spark, data_dir, "history_downloads")
    with cached(parse_downloads(spread(downloads))) as lines:
        valid_lines = lines.where(F.col("status") == "ok").drop("line")
        stored = outputs.write_all(
            parsed_bars=valid_lines, rejected_lines=get_rejected_lines(lines)
        )
    outputs.write(
        "empty_downloads",
        downloads.drop("body").join(stored["parsed_bars"], "download_id", "left_anti"),
    )
    return (
        stored["parsed_bars"]
        .unionByName(stored["rejected_lines"].drop("line"))
        .drop("fetched_at")
    )


def merge_downloads_into_bars(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the downloads into the stored price table, and return it with each bar's outcome.

    The first run initialises ``merged_bars`` from the ``bars`` that :func:`load_bar_history` wrote to
    the same directory, falling back to the raw bars. Each run then writes only new or updated bars
    in a single commit, so it is idempotent and safe to restart. ``outcome`` is 'kept', 'updated' or
    'inserted'. Invalid lines go to ``rejected_lines``.
    """
    outputs = Outputs(spark, out_dir)
    init_merged_bars(spark, data_dir, outputs)
    merged_table = outputs.table("merged_bars", key=["symbol", "ts"])
    with cached(
        parse_downloads(spread(read_table(spark, data_dir, "history_downloads")))
    ) as lines:
        outputs.table("rejected_lines", key=["download_id", "line_no"]).upsert(
            get_rejected_lines(lines)
        )
        merged_table.upsert(compute_price_upserts(lines, merged_table.matching(lines)))
    return merged_table.read().select("symbol", "ts", *BAR_COLUMNS, "outcome")


def init_merged_bars(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame | None:
    """Create ``merged_bars`` if it does not exist. Return the stored rows only if it was created from raw bars."""
    merged_table = outputs.table("merged_bars", key=["symbol", "ts"])
    bars_table = outputs.table("bars")
    if merged_table.exists():
        return None
    if bars_table.exists():
        merged_table.publish(to_initial_bars(bars_table.read()), in_place=True)
        return None
    return merged_table.publish(
        to_initial_bars(read_bars(spark, data_dir)), in_place=True
    )


def load_portfolio_universe(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "5y",
    as_of: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the price history of every portfolio symbol, and return each member's coverage.

    ``status`` is 'ok', 'no_history' for a known instrument without bars, or 'unknown'. Writes
    ``universe_bars`` (one history per symbol, even if several portfolios hold it) and ``problem_members``.
    """
    outputs = Outputs(spark, out_dir)
    members = read_members(spark, data_dir)
    universe_bars = read_bars(spark, data_dir, period, as_of).join(
        members.select("symbol").distinct(), "symbol", "left_semi"
    )
    coverage = (
        outputs.write(
            "universe_bars", universe_bars.select("symbol", "ts", *PRICE_COLUMNS)
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("close_price", "ts").alias("last_close"),
        )
    )
    instruments = read_table(spark, data_dir, "instruments").select(
        "symbol", "exchange_code", F.lit(True).alias("known")
    )
    status = (
        F.when(F.col("n_bars") > 0, "ok")
        .when(F.col("known"), "no_history")
        .otherwise("unknown")
    )
    report = (
        members.join(instruments.join(coverage, "symbol", "full"), "symbol", "left")
        .fillna({"n_bars": 0})
        .select(
            *members.columns,
            "exchange_code",
            *coverage.columns[1:],
            status.alias("status"),
        )
    )
    report = outputs.write("member_coverage", report)
    outputs.write("problem_members", report.where(F.col("status") != "ok"))
    return report
