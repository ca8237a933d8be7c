"""Packed histories: one row per symbol, with arrays that hold one element per calendar day from ``first_ts`` on.

Days without a value are stored as null, so any date can be looked up by offset without a search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_histories(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Pack the double columns ``value_cols`` into daily arrays. Rows must be unique by ``symbol`` and ``ts``."""
    null_padding = "array_repeat(double(null), coalesce(datediff(point.ts, get(points, place - 1).ts) - 1, 0))"
    array_exprs = (
        f"flatten(transform(points, (point, place) -> {null_padding} || array(point.{c}))) AS {c}"
        for c in value_cols
    )
    points_df = df.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("ts", *value_cols))).alias("points")
    )
    return points_df.selectExpr("symbol", "points[0].ts AS first_ts", *array_exprs)


def get_packed_columns(histories_df: DataFrame) -> list[str]:
    """Return the names of the packed array columns."""
    return [name for name in histories_df.columns if name not in ("symbol", "first_ts")]


def estimate_history_bytes(histories_df: DataFrame) -> Column:
    """Return an upper bound on each row's in-memory size in bytes."""
    n_elements = sum(
        F.size(name).cast("bigint") for name in get_packed_columns(histories_df)
    )
    return 100 + F.octet_length("symbol") + 9 * n_elements


def select_on_dates(value_col: str) -> Column:
    """Look up the values of a packed history on the row's ``dates``."""
    return F.expr(f"transform(dates, day -> get({value_col}, datediff(day, first_ts)))")


def cropped(
    histories_df: DataFrame, value_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Slice the arrays ``value_cols`` to the inclusive date range between ``start_col`` and ``end_col``."""
    start = F.greatest("first_ts", start_col)
    slice_args = F.greatest(F.datediff(start, "first_ts") + 1, F.lit(1)), F.greatest(
        F.datediff(end_col, start) + 1, F.lit(0)
    )
    return histories_df.withColumns(
        {name: F.slice(name, *slice_args) for name in value_cols} | {"first_ts": start}
    )


def build_group_calendars(
    members_df: DataFrame, histories_df: DataFrame, keys: Sequence[str], intersect: bool
) -> DataFrame:
    """Return each group's ``n_members`` and the ``dates`` on which any member has a value, or all if ``intersect``.

    Only the first packed column is checked. Each symbol's calendar is a bitmap of 64-day words, so
    a built-in aggregate can combine the words of any number of members. Every member also
    contributes one null sentinel word, whose count is therefore the group size.
    """
    group_bitmaps_df = (
        members_df.join(_bitmaps(histories_df), "symbol", "left")
        .selectExpr(*keys, "inline(coalesce(words, array()) || array(null))")
        .groupBy(*keys, "word")
        .agg(
            F.count("*").alias("n"),
            (F.bit_and if intersect else F.bit_or)("bits").alias("bits"),
        )
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n_members"),
            F.sort_array(F.collect_list(F.struct("word", "n", "bits"))).alias("words"),
        )
    )
    eligible_words = "filter(words, w -> w.n = n_members)" if intersect else "words"
    set_bits = "filter(sequence(0, 63), bit -> getbit(w.bits, bit) = 1)"
    dates = f"flatten(transform({eligible_words}, w -> transform({set_bits}, bit -> date_from_unix_date(64 * w.word + bit))))"
    return group_bitmaps_df.selectExpr(*keys, "n_members", f"{dates} AS dates")


def _bitmaps(histories_df: DataFrame) -> DataFrame:
    """Build each symbol's date bitmap, ``words``. Bit b of word w represents day 64 * w + b since the Unix epoch."""
    value_col = get_packed_columns(histories_df)[0]
    first_day = "unix_date(first_ts)"
    word_indices = f"sequence(shiftright({first_day}, 6), shiftright({first_day} + size({value_col}), 6))"
    day_value = f"get({value_col}, 64 * word + bit - {first_day})"
    bits = f"aggregate(sequence(0, 63), 0L, (bits, bit) -> nvl2({day_value}, bits | shiftleft(1L, bit), bits))"
    words = (
        f"transform({word_indices}, word -> named_struct('word', word, 'bits', {bits}))"
    )
    return histories_df.selectExpr("symbol", f"{words} AS words")
