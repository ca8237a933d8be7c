"""Jobs that evaluate external forecasts against realised market outcomes.

A forecast applies to the session after its ``ts``. It is scored only if an exactly matching symbol has
a bar on ``ts`` and a subsequent bar.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions import metrics
from tickfold.functions.columns import binarize
from tickfold.functions.metrics import ConfusionMatrix
from tickfold.operators import scoring
from tickfold.operators.performance import performance_stats
from tickfold.operators.skew import salted_join
from tickfold.operators.timeseries import with_direction
from tickfold.sources.bars import read_bars
from tickfold.sources.calls import CALL_KEY, read_calls

__all__ = [
    "forecast_classification_report",
    "forecast_confusion_matrix",
    "forecast_direction_scores",
    "forecast_price_errors",
    "forecast_signal_backtest",
    "forecast_threshold_search",
    "join_forecasts_to_outcomes",
]

# Minimum probability of a rise for a high-confidence forecast.
HIGH_THRESHOLD = 0.6
# When false negatives cost more than false positives, any probability above this is a positive prediction.
LOW_THRESHOLD = 0.4


def read_outcomes(
    spark: SparkSession, data_dir: str, forecasts: DataFrame | None = None
) -> DataFrame:
    """Read each bar's close, next close and direction; given ``forecasts``, start at each symbol's first forecast."""
    bars = read_bars(spark, data_dir).select("symbol", "ts", "close_price")
    if forecasts is not None:
        start_dates = forecasts.groupBy(F.col("symbol").alias("called")).agg(
            F.min("ts").alias("first_call")
        )
        bars = bars.join(
            start_dates, F.expr("symbol = called AND ts >= first_call"), "left_semi"
        )
    return with_direction(bars)


def _read_scored_forecasts(
    spark: SparkSession, data_dir: str, forecast_col: str = "prob_up"
) -> DataFrame:
    """Read forecasts with a non-null ``forecast_col`` and join them to their known outcomes."""
    forecasts = read_calls(spark, data_dir)
    outcomes = read_outcomes(spark, data_dir, forecasts).where(
        F.col("next_close").isNotNull()
    )
    return forecasts.where(F.col(forecast_col).isNotNull()).join(
        outcomes, ["symbol", "ts"]
    )


def _read_direction_forecasts(
    spark: SparkSession, data_dir: str, threshold: float, inclusive: bool
) -> DataFrame:
    return _read_scored_forecasts(spark, data_dir).withColumn(
        "prediction", binarize("prob_up", threshold, inclusive)
    )


def join_forecasts_to_outcomes(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Full outer join forecasts to outcomes over the date range in which each forecaster covered each symbol.

    ``found`` is 'both', 'call_only' or 'bar_only', which identifies unmatched forecasts and skipped sessions.
    """
    forecasts = read_calls(spark, data_dir)
    ranges = forecasts.groupBy("forecaster", "symbol").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    # Include the year in the join key so a short date range is not joined to the symbol's entire history.
    yearly_ranges = ranges.withColumn(
        "year", F.explode(F.sequence(F.year("first_ts"), F.year("last_ts")))
    )
    outcomes = read_outcomes(spark, data_dir, forecasts).withColumn(
        "year", F.year("ts")
    )
    outcomes_in_range = salted_join(
        yearly_ranges, outcomes, ["symbol", "year"], ["forecaster"]
    ).where("ts BETWEEN first_ts AND last_ts")
    match_status = (
        F.when(F.isnull("issued_at"), "bar_only")
        .when(F.isnull("close_price"), "call_only")
        .otherwise("both")
    )
    return forecasts.join(outcomes_in_range, list(CALL_KEY), "full").select(
        *CALL_KEY,
        match_status.alias("found"),
        "next_close",
        "label",
        "prob_up",
        "price_call",
        binarize("prob_up", threshold, inclusive=True).alias("prediction"),
    )


def forecast_direction_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Compute each forecaster's precision, recall, accuracy, F1, F2 and fractions of up and down predictions."""
    return scoring.compute_binary_scores(
        _read_direction_forecasts(spark, data_dir, threshold, inclusive=True),
        ["forecaster"],
    )


def forecast_confusion_matrix(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_THRESHOLD
) -> DataFrame:
    """Compute each forecaster's confusion matrix, predicting a rise when ``prob_up > threshold``."""
    forecasts = _read_direction_forecasts(spark, data_dir, threshold, inclusive=False)
    return scoring.confusion_matrix(
        forecasts, ["forecaster"], classes=(0, 1)
    ).withColumnRenamed("n_rows", "n_calls")


def forecast_classification_report(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_THRESHOLD
) -> DataFrame:
    """Compute each forecaster's per-class and averaged metrics, predicting a rise when ``prob_up > threshold``."""
    forecasts = _read_direction_forecasts(spark, data_dir, threshold, inclusive=False)
    return scoring.classification_report(forecasts, ["forecaster"], classes=(0, 1))


def forecast_price_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-close error metrics per forecaster and symbol, with the MAE of a naive last-close baseline."""
    forecasts = _read_scored_forecasts(spark, data_dir, "price_call").withColumnRenamed(
        "price_call", "prediction"
    )
    naive_mae = metrics.mae("next_close", "close_price").alias("naive_mae")
    errors = scoring.compute_regression_scores(
        forecasts, ["forecaster", "symbol"], naive_mae, label="next_close"
    )
    return errors.withColumnRenamed("n_rows", "n_calls")


def forecast_threshold_search(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = range(5, 100, 5),
    metric: Callable[[ConfusionMatrix], Column] = ConfusionMatrix.f2,
    metric_name: str = "f2",
) -> DataFrame:
    """Score every forecaster at each probability threshold and flag the best threshold.

    ``metric`` builds the score to maximise from the four confusion matrix counts.
    """
    forecasts = _read_scored_forecasts(spark, data_dir)
    return scoring.search_thresholds(
        forecasts, ["forecaster"], "prob_up", percents, metric, metric_name
    )


def forecast_signal_backtest(
    spark: SparkSession, data_dir: str, *, threshold: float = HIGH_THRESHOLD
) -> DataFrame:
    """Backtest an equal-weight, long-only strategy on each forecaster's signals, ignoring transaction costs.

    The strategy buys when ``prob_up >= threshold`` and holds cash on days with forecasts but no buy signal.
    """
    trade_return = F.when(
        F.col("prob_up") >= threshold, F.col("next_close") / F.col("close_price") - 1
    )
    daily = (
        _read_scored_forecasts(spark, data_dir)
        .groupBy("forecaster", "ts")
        .agg(
            F.coalesce(F.avg(trade_return), F.lit(0.0)).alias("ret"),
            F.count(trade_return).alias("trades"),
        )
    )
    return performance_stats(daily, ["forecaster"], F.sum("trades").alias("n_trades"))
