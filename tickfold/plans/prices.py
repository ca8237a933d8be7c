"""Per-symbol price history jobs: returns, features, performance and time-series splits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import positive_or_null
from tickfold.functions.performance import SESSIONS_PER_YEAR
from tickfold.operators.performance import performance_stats, with_drawdown
from tickfold.operators.prepare import standardize_per_symbol
from tickfold.operators.time_splits import (
    WalkForward,
    split_chronological,
    with_positions,
)
from tickfold.operators.timeseries import (
    LONG_HORIZONS,
    SHORT_HORIZONS,
    drop_incomplete,
    interpolate_linear,
    build_labelled_features,
    with_direction,
    with_returns,
    with_rolling_means,
)
from tickfold.sources.bars import PRICE_COLUMNS, read_bars, read_latest_fetches

__all__ = [
    "cropped_holdout_split",
    "daily_returns",
    "equity_and_drawdown",
    "horizon_features",
    "interpolate_missing_closes",
    "next_day_targets",
    "rolling_close_means",
    "scaled_chronological_split",
    "symbol_performance_stats",
    "walk_forward_folds",
]

# Forecasting excludes earlier bars by default because they reflect a different market regime.
FORECAST_START = date(2000, 1, 1)


def daily_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "max",
    as_of: date | None = None,
) -> DataFrame:
    """Compute each bar's return from the previous bar and flag whether the next close is at least as high."""
    bars = with_direction(
        with_returns(read_bars(spark, data_dir, period, as_of)),
        "up_or_flat",
        flat_is_up=True,
    )
    return bars.select("symbol", "ts", "close_price", "ret", "up_or_flat")


def next_day_targets(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_START
) -> DataFrame:
    """Build the forecasting table: OHLCV features, the next close, and a label for whether it is strictly higher."""
    bars = with_direction(read_bars(spark, data_dir, start=start))
    return bars.select("symbol", "ts", *PRICE_COLUMNS, "next_close", "label")


def rolling_close_means(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = SHORT_HORIZONS
) -> DataFrame:
    """Compute moving averages of each symbol's close; each average is null until its window is full."""
    return with_rolling_means(
        read_bars(spark, data_dir).select("symbol", "ts", "close_price"), horizons
    )


def horizon_features(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = LONG_HORIZONS,
    start: date = FORECAST_START,
) -> DataFrame:
    """Build labelled close-ratio and up-day-count features, dropping warm-up rows and incomplete bars.

    Incomplete bars are excluded from the output but still contribute to other rows' windows.
    """
    return build_labelled_features(read_bars(spark, data_dir, start=start), horizons)


def interpolate_missing_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close for every fetched session, linearly interpolating missing or invalid values."""
    closes = read_latest_fetches(spark, data_dir).select(
        "symbol", "ts", positive_or_null("close_price").alias("close_price")
    )
    return interpolate_linear(closes, "close_price", "filled_close").select(
        "symbol",
        "ts",
        F.col("close_price").isNull().alias("was_missing"),
        "filled_close",
    )


def equity_and_drawdown(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "max",
    as_of: date | None = None,
) -> DataFrame:
    """Compute each symbol's equity curve and drawdown for an initial investment of one unit."""
    return with_drawdown(_read_returns(spark, data_dir, period, as_of), ["symbol"])


def symbol_performance_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "max",
    as_of: date | None = None,
    periods_per_year: int = SESSIONS_PER_YEAR,
) -> DataFrame:
    """Compute each symbol's annual return, annual volatility, Sharpe ratio and maximum drawdown."""
    return performance_stats(
        _read_returns(spark, data_dir, period, as_of),
        ["symbol"],
        periods_per_year=periods_per_year,
    )


def cropped_holdout_split(
    spark: SparkSession, data_dir: str, *, crop: int = 100, holdout: int = 100
) -> DataFrame:
    """Mark each symbol's last ``crop`` bars 'cropped', the preceding ``holdout`` bars 'test', and the rest 'train'."""
    from_end = F.col("from_end")
    split = (
        F.when(from_end <= crop, "cropped")
        .when(from_end <= crop + holdout, "test")
        .otherwise("train")
    )
    return with_positions(read_bars(spark, data_dir)).select(
        "symbol", "ts", "from_end", split.alias("split")
    )


def scaled_chronological_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2
) -> DataFrame:
    """Split each symbol's complete bars chronologically and standardise both splits using training statistics."""
    bars = drop_incomplete(read_bars(spark, data_dir), PRICE_COLUMNS)
    z_score_names = {
        column: f"z_{column.removesuffix('_price')}" for column in PRICE_COLUMNS
    }
    scaled = standardize_per_symbol(
        split_chronological(bars, test_share), z_score_names
    )
    return scaled.select("symbol", "ts", "split", *z_score_names.values())


def walk_forward_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FORECAST_START,
    first_train: int = 2500,
    step: int = 250,
) -> DataFrame:
    """Build each symbol's expanding-window folds, with the fraction of up days as a model baseline."""
    targets = drop_incomplete(next_day_targets(spark, data_dir, start=start))
    return WalkForward(first_train, step).layout(targets)


def _read_returns(
    spark: SparkSession, data_dir: str, period: str, as_of: date | None
) -> DataFrame:
    return (
        with_returns(read_bars(spark, data_dir, period, as_of))
        .select("symbol", "ts", "ret")
        .dropna()
    )
