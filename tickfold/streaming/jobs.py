"""Streaming counterparts of the batch jobs, built from the same operators.

Restatements can arrive years late, so no watermark could safely evict a key from a state store.
These jobs therefore do not use one. Each micro-batch is deduplicated to its latest rows and merged
into a stored table, and only the affected symbols, portfolios or months are recomputed.

Each job processes all available data and returns its table, unless ``every`` sets a trigger interval
to keep it running. ``files_per_batch`` limits the size of a micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import binarize
from tickfold.functions.metrics import ConfusionMatrix
from tickfold.models.per_symbol import history_tasks, score_with_forests, train_forests
from tickfold.operators.panel import PORTFOLIO_KEYS, build_inner_panel
from tickfold.operators.performance import performance_stats
from tickfold.operators.time_splits import with_positions
from tickfold.operators.timeseries import (
    SHORT_HORIZONS,
    drop_incomplete,
    get_horizon_columns,
    with_direction,
    with_horizon_features,
    with_returns,
)
from tickfold.plans.forecasts import DIRECTION_FOREST, as_calls
from tickfold.plans.scorecards import HIGH_THRESHOLD, read_outcomes
from tickfold.runtime import materialize
from tickfold.sources.bars import (
    BAR_KEY,
    PRICE_COLUMNS,
    has_valid_close,
    deduplicate_fetches,
    read_bars,
    since,
    filter_trailing_period,
)
from tickfold.sources.calls import CALL_KEY, deduplicate_calls
from tickfold.sources.portfolios import read_members
from tickfold.sources.store import Outputs
from tickfold.sources.tables import stream_table
from tickfold.streaming.recent import RecentBars
from tickfold.streaming.upserts import run_stream, upsert_newer

__all__ = [
    "stream_bar_upserts",
    "stream_direction_calls",
    "stream_forecast_scores",
    "stream_latest_features",
    "stream_portfolio_risk",
]


def stream_bar_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest fetch of each bar, valid or not, and its fetch count into ``live_bars``.

    ``fetch_log`` records processed fetches so that duplicates are not counted twice.
    """
    outputs = Outputs(spark, out_dir)
    bars = outputs.table("live_bars", BAR_KEY)
    fetch_log = outputs.table("fetch_log", [*BAR_KEY, "fetched_at"])

    def process_batch(batch: DataFrame) -> None:
        fetch_log.upsert(batch.select(fetch_log.key).distinct())
        if bars.exists():
            keys_df = batch.select(*BAR_KEY)
            versions = batch.union(bars.matching(keys_df).select(batch.columns))
            fetches = fetch_log.matching(keys_df)
        else:
            versions, fetches = batch, fetch_log.read()
        counts = fetches.groupBy(*BAR_KEY).agg(F.count("*").alias("n_fetches"))
        bars.upsert(
            deduplicate_fetches(versions)
            .withColumn("usable", has_valid_close())
            .join(counts, bars.key)
        )

    return run_stream(
        stream_table(spark, data_dir, "daily_bars", files_per_batch),
        process_batch,
        bars,
        every,
    )


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = SHORT_HORIZONS,
    files_per_batch: int | None = None,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each symbol's latest bar, return and rolling features in ``latest_features``.

    Restatements update the values. An invalid restatement removes its bar, and a symbol with no valid bars
    left is deleted.
    """
    outputs = Outputs(spark, out_dir)
    features = outputs.table("latest_features", ["symbol"])
    recent = RecentBars(
        outputs, "latest_features", ["close_price"], lookback=max(horizons) + 1
    )

    def process_batch(batch: DataFrame) -> None:
        bars = with_positions(
            with_horizon_features(with_returns(recent.merge(batch)), horizons)
        )
        latest = bars.where(F.col("from_end") == 1).select(
            *BAR_KEY, "close_price", "ret", *get_horizon_columns(horizons)
        )
        features.upsert(latest, replacing=batch)

    return run_stream(
        stream_table(spark, data_dir, "daily_bars", files_per_batch),
        process_batch,
        features,
        every,
    )


def stream_direction_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    serve_from: date = date(2025, 1, 1),
    horizons: Sequence[int] = SHORT_HORIZONS,
    threshold: float = HIGH_THRESHOLD,
    files_per_batch: int | None = None,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Score each bar from ``serve_from`` onward with its symbol's saved forest and upsert into ``direction_calls``.

    The first run trains the forests on bars whose outcome precedes that date and saves them in
    ``direction_models``. They are never retrained. A restatement updates every prediction whose feature
    windows include it, and the prediction for an invalidated bar is deleted.
    """
    outputs = Outputs(spark, out_dir)
    feature_cols = [*PRICE_COLUMNS, *get_horizon_columns(horizons)]
    models = outputs.table("direction_models", ["symbol"])
    calls = outputs.table("direction_calls", BAR_KEY)
    recent = RecentBars(
        outputs, "direction_calls", PRICE_COLUMNS, lookback=max(horizons)
    )
    if not models.exists():
        history = read_bars(
            spark,
            data_dir,
            as_of=serve_from - timedelta(days=1),
            least_tasks=history_tasks(spark),
        )
        train_df = drop_incomplete(
            with_horizon_features(with_direction(history), horizons),
            [*feature_cols, "label"],
        )
        models.publish(
            train_forests(train_df, feature_cols, "label", DIRECTION_FOREST, dealt=True)
        )

    def process_batch(batch: DataFrame) -> None:
        bars = recent.merge(batch, earliest=serve_from)
        is_affected = F.col("ts") >= F.col("changed_from")
        features = materialize(
            drop_incomplete(with_horizon_features(bars, horizons), feature_cols).where(
                is_affected
            )
        )
        estimates = score_with_forests(
            models.matching(features), features, feature_cols
        ).join(features, calls.key)
        updates = as_calls(
            estimates.select(*BAR_KEY, "n_train", "close_price", "estimate"), threshold
        )
        calls.upsert(
            updates,
            bars.where(is_affected)
            .select(*BAR_KEY)
            .union(since(batch, serve_from).select(*BAR_KEY)),
        )

    return run_stream(
        stream_table(spark, data_dir, "daily_bars", files_per_batch),
        process_batch,
        calls,
        every,
    )


def stream_portfolio_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each portfolio's equal-weight performance over ``period`` in ``portfolio_risk``."""
    outputs = Outputs(spark, out_dir)
    closes = outputs.table("portfolio_risk_closes", BAR_KEY)
    metrics = outputs.table("portfolio_risk", PORTFOLIO_KEYS)
    members = read_members(spark, data_dir)

    def process_batch(batch: DataFrame) -> None:
        upsert_newer(
            closes,
            deduplicate_fetches(batch).select(*BAR_KEY, "close_price", "fetched_at"),
            "fetched_at",
        )
        portfolio_ids = (
            members.join(batch.select("symbol").distinct(), "symbol", "left_semi")
            .select(*PORTFOLIO_KEYS)
            .distinct()
        )
        affected = materialize(
            members.join(portfolio_ids, list(PORTFOLIO_KEYS), "left_semi")
        )
        panel = build_inner_panel(
            affected, closes.matching(affected).where(has_valid_close())
        )
        daily_returns = (
            panel.rows("ret")
            .groupBy(*PORTFOLIO_KEYS, "ts")
            .agg(F.avg("ret").alias("ret"))
        )
        metrics.upsert(
            performance_stats(
                daily_returns, PORTFOLIO_KEYS, F.max("ts").alias("last_ts")
            ),
            replacing=affected,
        )

    fetches = filter_trailing_period(
        stream_table(spark, data_dir, "daily_bars", files_per_batch), period, as_of
    )
    return run_stream(fetches, process_batch, metrics, every)


def stream_forecast_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = HIGH_THRESHOLD,
    files_per_batch: int | None = None,
    every: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each forecaster's monthly confusion counts, precision and accuracy in ``monthly_scores``.

    Incoming forecasts are evaluated against a snapshot of the bars taken when the run starts. A revised
    forecast replaces the earlier version.
    """
    outputs = Outputs(spark, out_dir)
    scores = outputs.table("monthly_scores", ["forecaster", "month_start"])
    calls = outputs.table("monthly_scores_calls", ["month_start", *CALL_KEY])
    labels = outputs.table("monthly_scores_labels", ["month_start", *BAR_KEY])
    month_start = F.trunc("ts", "month").alias("month_start")
    counts = ConfusionMatrix.tally()
    labels.publish(
        read_outcomes(spark, data_dir).select(month_start, *BAR_KEY, "label").dropna()
    )

    def process_batch(batch: DataFrame) -> None:
        prediction = binarize("prob_up", threshold, inclusive=True).alias("prediction")
        upsert_newer(
            calls,
            deduplicate_calls(batch).select(
                month_start, *CALL_KEY, prediction, "issued_at"
            ),
            "issued_at",
        )
        keys_df = materialize(batch.select("forecaster", month_start).distinct())
        labelled = (
            calls.matching(keys_df)
            .dropna(subset="prediction")
            .join(labels.matching(keys_df), labels.key)
        )
        monthly_scores = labelled.groupBy(scores.key).agg(
            *(count.alias(name) for name, count in counts._asdict().items()),
            counts.precision().alias("precision_score"),
            counts.accuracy().alias("accuracy"),
        )
        scores.upsert(monthly_scores, replacing=keys_df)

    return run_stream(
        stream_table(spark, data_dir, "outside_forecasts", files_per_batch),
        process_batch,
        scores,
        every,
    )
