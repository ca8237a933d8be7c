"""Sort-based exact deduplication in pure Spark SQL.

Rows are range-partitioned on (prefix bytes, digest, hashed id) using sampled bounds that balance the
partitions, so a common prefix or even a text with millions of duplicates is spread over many tasks.
Each range is sorted by full normalised text, and a row that differs from the previous one starts a
new run. Only runs at a range boundary can continue in another range; those few are compared again.
Digests route rows to partitions, but equality is always checked on the full bytes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.llm.tables import filter_documents
from tickfold.runtime import materialize_step, task_count

_PREFIX_BYTES = 16
# Number of leading hex digits in a range key that identical texts share: the prefix bytes and the SHA-256.
_CONTENT_DIGITS = 2 * _PREFIX_BYTES + 64
_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES = 250_000


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    normalised: Column | None = None,
    n_ranges: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalised text.

    Rows are duplicates if they match on ``normalised``, which defaults to ASCII-lowercased ``text``.
    Each group keeps the row with the smallest or largest id. Null and empty texts form one group.
    Repeated rows are all counted and exactly one is kept. Rows with a null id are dropped, and empty
    input gives empty output. Texts are never truncated, and other columns are ignored regardless of name.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    normalised = lower_ascii(F.col("text")) if normalised is None else normalised
    df = docs.where(F.col("doc_id").isNotNull())
    df = df.select(
        "doc_id", F.coalesce(normalised, F.lit("")).cast("binary").alias("content")
    )
    bounds = _sample_range_bounds(df, n_ranges or task_count(docs.sparkSession))
    runs = materialize_step(
        _number_sorted_runs(df, bounds, F.asc if keep == "smallest" else F.desc)
    )
    # Small enough to broadcast: each range has two bounds, and so at most two boundary runs.
    merged_runs = F.broadcast(
        _merge_boundary_runs(runs, F.min if keep == "smallest" else F.max)
    )
    keep_id = F.coalesce("group_leader", "leader")
    return runs.join(merged_runs, ["range", "run"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("opens_run") & (F.col("doc_id") == keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns.

    Different texts with the same id are evaluated separately.
    """
    return filter_documents(docs, lambda df: find_exact_duplicates(df, **options))


def _range_key() -> Column:
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    return F.concat(
        prefix, F.sha2("content", 256), F.lpad(F.hex(F.xxhash64("doc_id")), 16, "0")
    )


def _sample_range_bounds(df: DataFrame, n_ranges: int) -> list[str]:
    """Return the sorted lower bounds of the ranges. The first is the empty string, which sorts before every key."""
    sample_size = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sampled_df = df.where(
        F.pmod(
            F.xxhash64("doc_id", F.lit("splitter")),
            F.lit(max(df.count() // sample_size, 1)),
        )
        == 0
    )
    sampled_keys = sampled_df.select(_range_key()).distinct().limit(4 * sample_size)
    keys = sorted(key for (key,) in sampled_keys.collect())
    return sorted(
        {"", *(keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys)}
    )


def _find_range_index(key: Column, bounds: Column, n_bounds: int) -> Column:
    """Binary search for the index of the last bound that is less than or equal to ``key``."""

    def search_step(state: Column, step: Column) -> Column:
        candidate = state["at"] + step
        index = F.when(F.get(bounds, candidate) <= state["key"], candidate).otherwise(
            state["at"]
        )
        return F.struct(state["key"].alias("key"), index.alias("at"))

    steps = F.lit([2**power for power in reversed(range(n_bounds.bit_length()))])
    return F.aggregate(
        steps, F.struct(key.alias("key"), F.lit(0).alias("at")), search_step
    )["at"]


def _number_sorted_runs(df: DataFrame, bounds: list[str], sort_order) -> DataFrame:
    """Number the runs of duplicate rows in each range. Only the first row of a boundary run retains its text."""
    bounds_array = F.split(F.lit(",".join(bounds)), ",")
    with_range = df.withColumn(
        "range", _find_range_index(_range_key(), bounds_array, len(bounds))
    )
    range_window = Window.partitionBy("range").orderBy("content", sort_order("doc_id"))
    with_run_starts = with_range.repartitionById(len(bounds), "range").select(
        "*",
        (~F.col("content").eqNullSafe(F.lag("content").over(range_window))).alias(
            "opens_run"
        ),
        F.row_number().over(range_window).alias("place"),
    )
    digest = F.col("text_sha256")
    lower, upper = (
        F.left(F.get(bounds_array, F.col("range") + offset), F.lit(_CONTENT_DIGITS))
        for offset in (0, 1)
    )
    boundary_content = F.when(
        F.col("opens_run") & (lower.endswith(digest) | upper.endswith(digest)),
        F.col("content"),
    )
    pruned = with_run_starts.withColumn(
        "text_sha256", F.sha2("content", 256)
    ).withColumn("content", boundary_content)
    numbered = pruned.withColumn(
        "run",
        F.count_if("opens_run").over(Window.partitionBy("range").orderBy("place")),
    )
    run_window = Window.partitionBy("range", "run")
    run_stats = {
        "leader": F.min_by("doc_id", "place").over(run_window),
        "run_size": F.count("*").over(run_window),
    }
    return numbered.withColumns(run_stats).drop("place")


def _merge_boundary_runs(runs: DataFrame, keep_id_agg) -> DataFrame:
    """Return the id to keep and the total group size for each run that may continue across a range boundary."""
    groups = (
        runs.where(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            keep_id_agg("leader").alias("group_leader"),
            F.sum("run_size").alias("group_size"),
            F.collect_list(F.struct("range", "run")).alias("runs"),
        )
    )
    return groups.select(F.inline("runs"), "group_leader", "group_size")
