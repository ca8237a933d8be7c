"""Parse the price source's CSV responses into typed bars and merge them into the stored bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.functions.columns import finite_or_null
from tickfold.sources.bars import BAR_COLUMNS, has_valid_close

# Source formats. The time and UTC offset after a date are ignored because trading sessions use the local date.
HEADER_PREFIX = "Date,"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"

# The version of a bar that sorts highest on these columns takes precedence. A bar that did not come
# from a download has nulls in the last two, so it loses ties on ``fetched_at``.
PRECEDENCE_COLUMNS = ("fetched_at", "download_id", "line_no")


def _parse_field(index: int, pattern: str, data_type: str) -> Column:
    """Parse a field of a complete line as ``data_type``, returning null if it is malformed or out of range."""
    text = F.regexp_extract(F.get("fields", index), pattern, 0)
    return F.when(F.col("complete"), text.try_cast(data_type))


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse downloads into one row per data line, with its raw text, typed fields and status.

    The status is 'short' (too few fields), 'bad_date', 'bad_close' or 'ok'. Headers and empty
    lines are skipped but still count towards ``line_no``.
    """
    lines_df = (
        downloads.select(
            "download_id", "symbol", "fetched_at", F.posexplode(F.split("body", "\n"))
        )
        .withColumns(
            {"line_no": F.col("pos") + 1, "line": F.regexp_replace("col", r"\r\z", "")}
        )
        .where((F.col("line") != "") & ~F.col("line").startswith(HEADER_PREFIX))
        .withColumn("fields", F.split("line", ","))
        .withColumn("complete", F.size("fields") > len(BAR_COLUMNS))
    )
    parsed_cols = {"ts": _parse_field(0, DATE_PATTERN, "date")}
    for index, name in enumerate(BAR_COLUMNS, start=1):
        if name == "volume":
            parsed_cols[name] = _parse_field(index, INTEGER_PATTERN, "bigint")
        else:
            parsed_cols[name] = finite_or_null(
                _parse_field(index, DECIMAL_PATTERN, "double")
            )
    status = (
        F.when(~F.col("complete"), "short")
        .when(F.col("ts").isNull(), "bad_date")
        .when(~has_valid_close(), "bad_close")
        .otherwise("ok")
    )
    return lines_df.withColumns(parsed_cols).select(
        "download_id",
        "line_no",
        "symbol",
        status.alias("status"),
        "ts",
        *BAR_COLUMNS,
        "fetched_at",
        "line",
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, with their raw text and status."""
    return lines_df.where(F.col("status") != "ok")


def to_initial_bars(bars: DataFrame) -> DataFrame:
    """Convert bars to the merged price table's schema for the initial load, before any downloads are merged."""
    return bars.withColumns(
        {
            "download_id": F.lit(None).cast("bigint"),
            "line_no": F.lit(None).cast("int"),
            "outcome": F.lit("kept"),
        }
    )


def compute_price_upserts(lines_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute the rows to upsert into the price table from parsed lines.

    A line replaces an existing bar only if it has strictly higher precedence, so merging is idempotent
    and independent of order and batching. ``outcome`` is relative to the initial table.
    """
    latest_df = (
        lines_df.where(F.col("status") == "ok")
        .groupBy("symbol", "ts")
        .agg(F.max(F.struct(*PRECEDENCE_COLUMNS, *BAR_COLUMNS)).alias("newest"))
        .select("symbol", "ts", "newest.*")
    )
    existing_versions_df = existing_df.select(
        "symbol", "ts", "outcome", F.struct(*PRECEDENCE_COLUMNS).alias("stored_version")
    )
    outcome = F.when(F.col("outcome").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        latest_df.join(existing_versions_df, ["symbol", "ts"], "left")
        .where(
            F.col("stored_version").isNull()
            | (F.struct(*PRECEDENCE_COLUMNS) > F.col("stored_version"))
        )
        .withColumn("outcome", outcome)
        .select(existing_df.columns)
    )
