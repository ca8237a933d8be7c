"""Skew-resistant joins, ranks and running totals, for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.runtime import materialize, task_count, get_task_limit


def salted_join(
    requests: DataFrame,
    payloads: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join many narrow ``requests`` rows to large ``payloads`` rows on ``keys``, salting the hot keys.

    Adaptive query execution detects skew from a join's input size, so it misses skew in the output, as
    when every portfolio requests the benchmark's history. Each key gets salt buckets (lanes) in proportion
    to its request count, and its payload is replicated once per bucket. The hot keys, of which there is at most
    one per full bucket of requests, are broadcast so that the payloads are shuffled only once.
    """
    requests_per_salt = get_task_limit(requests.sparkSession, "requestsPerLane")
    salt_counts_df = requests.groupBy(*keys).agg(
        F.ceil(F.count("*") / requests_per_salt).alias("_lanes")
    )
    hot_keys_df = F.broadcast(salt_counts_df.where(F.col("_lanes") > 1))
    n_salts = F.coalesce("_lanes", F.lit(1))
    salted_df = requests.join(hot_keys_df, list(keys), "left").withColumn(
        "_lane", F.pmod(F.xxhash64(*salt_columns), n_salts)
    )
    replicated_df = payloads.join(hot_keys_df, list(keys), "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_lanes")
        .join(replicated_df.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if it fits within the session's limit; otherwise return it unchanged."""
    return (
        F.broadcast(df)
        if size_bytes <= get_task_limit(df.sparkSession, "broadcastBytes")
        else df
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a one-based rank within each group, for groups of any size. ``order`` must have no ties."""
    return with_running_total(df, keys, order, F.lit(1), name).withColumn(
        name, F.col(name).cast("int")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add an inclusive running total of ``amount`` within each group. ``order`` must have no ties.

    Rows are range-partitioned evenly, summed within each partition, and offset by the group's total
    in earlier partitions. Range boundaries come from sampling, so the partitions are materialized
    before they are aggregated.
    """
    partitioned_df = materialize(df).repartitionByRange(
        task_count(df.sparkSession), *keys, *order
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("_total")
    totals_df = partitioned_df.groupBy(*keys, "_range").agg(
        F.sum(amount).alias("_total")
    )
    offsets_df = totals_df.select(*keys, "_range", preceding_total.alias("_offset"))
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_offset") + F.sum(amount).over(running_window)
    return partitioned_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns, running_total.alias(name)
    )
