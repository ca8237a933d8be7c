"""A cache of each symbol's latest bars, so that micro-batches avoid reading the full history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.runtime import keep_in_place, materialize
from tickfold.sources.bars import (
    BAR_KEY,
    estimate_bar_partitions,
    has_valid_close,
    deduplicate_fetches_partitioned,
    deduplicate_fetches,
)
from tickfold.sources.store import Outputs

# Extra bars retained beyond the lookback window, so that the tail also covers recent restatements.
_TAIL_BUFFER_BARS = 64


class RecentBars:
    """Stores each bar's latest fetch in ``<name>_bars`` and each symbol's latest valid bars in ``<name>_tails``.

    A tail is one row holding all valid bars from ``since`` onward, or the full history if ``since`` is null.
    A symbol's history is read only when a restatement needs bars older than its tail.
    """

    def __init__(
        self, outputs: Outputs, name: str, values: Sequence[str], lookback: int
    ):
        self._history = outputs.table(f"{name}_bars", BAR_KEY)
        self._tails = outputs.table(f"{name}_tails", ["symbol"])
        self._values = list(values)
        self._lookback = lookback

    def merge(self, batch: DataFrame, earliest: date = date.max) -> DataFrame:
        """Merge a micro-batch and return valid bars for its symbols, with a ``changed_from`` column.

        ``changed_from`` is the later of ``earliest`` and the symbol's first date in the batch. The result has
        all bars from that date onward, plus at least ``lookback`` earlier bars where available. Replaying a
        batch is idempotent. A large initial batch is repartitioned by symbol once and cached on the executors
        until the scratch scope ends.
        """
        n_partitions = 1 if self._history.exists() else estimate_bar_partitions(batch)
        updates = (
            self._loaded(batch, n_partitions)
            if n_partitions > 1
            else self._upserted(batch)
        ).drop("fetched_at")
        symbols = updates.groupBy("symbol").agg(
            F.greatest(F.min("ts"), F.lit(earliest)).alias("changed_from")
        )
        if self._tails.exists():
            bars = self._continued(symbols, updates)
        else:
            full_history_symbols = symbols.withColumn(
                "since", F.lit(None).cast("date")
            ).hint("shuffle_hash")
            bars = updates.where(has_valid_close()).join(full_history_symbols, "symbol")

        latest_first = Window.partitionBy("symbol").orderBy(F.desc("ts"))
        tail_size = self._lookback + _TAIL_BUFFER_BARS
        position_cols = {
            "from_end": F.row_number().over(latest_first),
            "before_change": F.count_if(F.col("ts") < F.col("changed_from")).over(
                latest_first
            ),
        }
        bars = bars.withColumns(position_cols).where(
            F.col("before_change") <= tail_size
        )
        bars = keep_in_place(bars) if n_partitions > 1 else materialize(bars)
        tail_start = (
            F.when(F.count("*") == tail_size, F.min("ts"))
            .otherwise(F.max("since"))
            .alias("since")
        )
        bar_array = F.collect_list(F.struct("ts", *self._values)).alias("bars")
        tails = (
            bars.where(F.col("from_end") <= tail_size)
            .groupBy("symbol")
            .agg(tail_start, bar_array)
        )
        self._tails.upsert(tails, replacing=symbols)
        return bars.select(*BAR_KEY, *self._values, "changed_from")

    def _loaded(self, batch: DataFrame, n_partitions: int) -> DataFrame:
        """Backfill the history with the initial batch's latest fetches, and return them partitioned by symbol."""
        updates = keep_in_place(
            deduplicate_fetches_partitioned(batch, n_partitions).select(
                *BAR_KEY, *self._values, "fetched_at"
            )
        )
        self._history.publish(updates, in_place=True)
        return updates

    def _upserted(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch into the history, and return the latest fetch of each of its bars."""
        updates = materialize(
            deduplicate_fetches(batch).select(*BAR_KEY, *self._values, "fetched_at")
        )
        if self._history.exists():
            versions = updates.union(self._history.matching(updates)).groupBy(*BAR_KEY)
            latest_values = (
                F.max_by(name, "fetched_at").alias(name)
                for name in (*self._values, "fetched_at")
            )
            updates = materialize(versions.agg(*latest_values))
        self._history.upsert(updates)
        return updates

    def _continued(self, symbols: DataFrame, updates: DataFrame) -> DataFrame:
        """Apply ``updates`` to the tails of ``symbols``, falling back to the full history if a tail is too short."""
        tails = self._tails.matching(symbols)
        symbols = materialize(
            symbols.join(tails.select("symbol", "since"), "symbol", "left")
        )
        unchanged = tails.select("symbol", F.inline("bars")).join(
            updates, list(BAR_KEY), "left_anti"
        )
        bars = unchanged.unionByName(updates.where(has_valid_close())).join(
            symbols, "symbol"
        )
        bars = materialize(
            bars.where(F.col("since").isNull() | (F.col("ts") >= F.col("since")))
        )
        lookback_counts = (
            bars.where(F.col("ts") < F.col("changed_from")).groupBy("symbol").count()
        )
        covered = lookback_counts.where(F.col("count") >= self._lookback)
        to_reload = materialize(
            symbols.where(F.col("since").isNotNull()).join(
                covered, "symbol", "left_anti"
            )
        )
        if to_reload.isEmpty():
            return bars
        full_history = (
            self._history.matching(to_reload)
            .where(has_valid_close())
            .drop("fetched_at")
            .join(to_reload.drop("since"), "symbol")
        )
        return bars.join(to_reload, "symbol", "left_anti").unionByName(
            full_history, allowMissingColumns=True
        )
