"""Read and clean the manually entered portfolio tables: member lists, benchmarks and weight schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import finite_or_null
from tickfold.sources.tables import read_table


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read members, deduplicated by portfolio and symbol, keeping the earliest list position."""
    members_df = read_table(spark, data_dir, "portfolio_members")
    return members_df.groupBy("portfolio_id", "symbol").agg(
        F.min("list_place").alias("list_place")
    )


def read_benchmarked_members(
    spark: SparkSession, data_dir: str, required: bool = False
) -> DataFrame:
    """Read portfolio members with an ``is_benchmark`` flag.

    If ``required`` is true, keep only portfolios whose benchmark is one of their members.
    """
    benchmarks_df = read_table(spark, data_dir, "portfolios").select(
        "portfolio_id",
        F.col("benchmark_symbol").alias("symbol"),
        F.lit(True).alias("is_benchmark"),
    )
    members_df = read_members(spark, data_dir).join(
        benchmarks_df, ["portfolio_id", "symbol"], "left"
    )
    if required:
        members_df = members_df.join(
            members_df.where("is_benchmark").select("portfolio_id"),
            "portfolio_id",
            "left_semi",
        )
    return members_df.fillna({"is_benchmark": False})


def read_target_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated target weight schedules, keeping the largest finite weight per key, or 0 if there is none."""
    return (
        read_table(spark, data_dir, "target_weights")
        .groupBy("portfolio_id", "rebalance_ts", "symbol")
        .agg(F.coalesce(F.max(finite_or_null("weight")), F.lit(0.0)).alias("weight"))
    )
