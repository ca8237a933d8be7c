"""Read external forecasters' calls, keeping the latest revision of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import finite_or_null
from tickfold.sources.tables import read_table

CALL_KEY = ("forecaster", "symbol", "ts")


def deduplicate_calls(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued call per forecaster, symbol and trading session.

    Probabilities outside [0, 1] and non-finite prices become null, with no fallback to an earlier call.
    """
    prob_up = F.max_by("prob_up", "issued_at")
    return forecasts.groupBy(*CALL_KEY).agg(
        F.when(prob_up.between(0, 1), prob_up).alias("prob_up"),
        finite_or_null(F.max_by("price_call", "issued_at")).alias("price_call"),
        F.max("issued_at").alias("issued_at"),
    )


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest revision of each call from the ``outside_forecasts`` table."""
    return deduplicate_calls(read_table(spark, data_dir, "outside_forecasts"))
