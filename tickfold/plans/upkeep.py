"""Nightly job that incrementally updates the feature table from new downloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators.skew import broadcast_if_small
from tickfold.operators.timeseries import (
    LONG_HORIZONS,
    symbol_window,
    build_labelled_features,
)
from tickfold.plans.ingest import merge_downloads_into_bars, init_merged_bars
from tickfold.plans.prices import FORECAST_START
from tickfold.runtime import (
    run_concurrently,
    materialize,
    materialize_step,
    release_step,
)
from tickfold.sources.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    estimate_bar_partitions,
    read_bars,
    since,
)
from tickfold.sources.store import Outputs

__all__ = ["refresh_feature_table"]


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = LONG_HORIZONS,
    start: date = FORECAST_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge downloads into the bars, update the affected rows of ``features``, and return that table.

    The first run initializes the table from the raw bars. A row's ``outcome`` is 'inserted' if it was added after
    the initial load, 'updated' if a close in its windows or its next close has since been added or changed, and
    'kept' otherwise. Only affected rows are upserted, and rows that no longer qualify are deleted.
    ``featured_bars`` tracks the processed bars and is written last, so reruns pick up any unprocessed changes.
    """
    store = Outputs(spark, out_dir)
    key_cols = list(BAR_KEY)
    feature_table = store.table("features", key_cols)
    processed_table = store.table("featured_bars", key_cols)
    initial_bars = init_merged_bars(spark, data_dir, store)
    if missing_tables := [
        table for table in (feature_table, processed_table) if not table.exists()
    ]:
        inputs_df = _select_feature_inputs(
            read_bars(spark, data_dir, start=start)
            if initial_bars is None
            else since(initial_bars, start)
        )
        partitioned_df = (
            inputs_df
            if initial_bars is None
            else _repartition_by_symbol(inputs_df, estimate_bar_partitions(inputs_df))
        )
        initial_dfs = {
            feature_table: _features(partitioned_df, horizons).withColumn(
                "outcome", F.lit("kept")
            ),
            processed_table: inputs_df,
        }
        run_concurrently(
            spark,
            lambda table: table.publish(initial_dfs[table], in_place=True),
            missing_tables,
        )

    bars = since(
        merge_downloads_into_bars(spark, data_dir, out_dir=store.folder), start
    )
    downloaded_df = _select_feature_inputs(bars.where(F.col("outcome") != "kept"))
    previous_df = processed_table.matching(downloaded_df).toDF(
        *key_cols, "old_close", "was_complete"
    )
    close_changed = ~F.col("close_price").eqNullSafe(F.col("old_close"))
    changes_df = downloaded_df.join(previous_df, key_cols, "left").where(
        close_changed | (F.col("complete") != F.col("was_complete"))
    )
    changes_df = materialize(
        changes_df.select(*downloaded_df.columns, close_changed.alias("moved"))
    )
    if not changes_df.isEmpty():
        changed_symbols = changes_df.select("symbol").distinct()
        existing_df = feature_table.matching(changed_symbols).select(
            *key_cols, "outcome"
        )
        recomputed_df = _recompute_features(
            _select_feature_inputs(bars),
            changes_df,
            existing_df,
            horizons,
            estimate_bar_partitions(processed_table.read()),
        )
        # Only the key is needed for unaffected rows, so null out their other columns.
        masked_cols = {
            name: F.when(F.col("affected"), F.col(name))
            for name in recomputed_df.drop(*key_cols).columns
        }
        recomputed_df = materialize_step(recomputed_df.withColumns(masked_cols))
        feature_table.upsert(
            recomputed_df.where("affected").drop("affected"),
            existing_df.join(recomputed_df, key_cols, "left_anti"),
        )
        release_step(recomputed_df)
        processed_table.upsert(changes_df.drop("moved"))
    return feature_table.read()


def _select_feature_inputs(bars: DataFrame) -> DataFrame:
    """Select the feature table's only inputs: each bar's key, close price and completeness flag."""
    return bars.select(
        *BAR_KEY,
        "close_price",
        F.forall(F.array(*BAR_COLUMNS), F.isnotnull).alias("complete"),
    )


def _repartition_by_symbol(df: DataFrame, n_partitions: int) -> DataFrame:
    return (
        df.repartition(n_partitions, "symbol")
        if n_partitions > 1
        else df.repartition("symbol")
    )


def _features(
    inputs_df: DataFrame, horizons: Sequence[int], carry: Sequence[str] = ()
) -> DataFrame:
    """Build feature rows from the output of :func:`_select_feature_inputs`, passing through the ``carry`` columns."""
    return build_labelled_features(
        inputs_df.withColumn("complete", F.when(F.col("complete"), True)),
        horizons,
        carry,
    )


def _recompute_features(
    inputs_df: DataFrame,
    changes_df: DataFrame,
    existing_df: DataFrame,
    horizons: Sequence[int],
    n_partitions: int,
) -> DataFrame:
    """Recompute features for the changed symbols, with an ``affected`` flag and the ``outcome`` to write if it is set.

    A row is affected if it is missing from ``existing_df`` or depends on a close that has changed. The three
    inputs are combined in the single shuffle by symbol that the window functions already require.
    """
    in_initial_load = F.col("outcome").isin("kept", "updated").alias("was_first")
    combined_df = inputs_df.unionByName(
        changes_df.select(*BAR_KEY, "moved"), allowMissingColumns=True
    )
    combined_df = combined_df.unionByName(
        existing_df.select(*BAR_KEY, in_initial_load), allowMissingColumns=True
    )
    changed_symbols = changes_df.select("symbol").distinct()
    (symbol_bytes,) = changed_symbols.agg(F.sum(100 + F.octet_length("symbol"))).first()
    combined_df = _repartition_by_symbol(
        combined_df.join(
            broadcast_if_small(changed_symbols, symbol_bytes or 0), "symbol"
        ),
        n_partitions,
    )
    merged_df = combined_df.groupBy(*BAR_KEY).agg(
        *(F.max(name).alias(name) for name in combined_df.drop(*BAR_KEY).columns)
    )
    change_counts_df = merged_df.where(F.col("complete").isNotNull()).withColumn(
        "moved", F.count_if("moved").over(symbol_window())
    )
    window_changed = F.lead("moved").over(symbol_window()) > F.lag(
        "moved", max(horizons) + 1, 0
    ).over(symbol_window())
    outcome = F.when(F.col("was_first"), "updated").otherwise("inserted")
    flagged_df = change_counts_df.withColumns(
        {"outcome": outcome, "affected": window_changed | F.col("was_first").isNull()}
    )
    return _features(
        flagged_df.drop("was_first"), horizons, carry=["outcome", "affected"]
    )
