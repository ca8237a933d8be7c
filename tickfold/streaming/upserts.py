"""Helpers for upserting streaming micro-batches into stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.runtime import create_local_df, scratch_scope
from tickfold.sources.store import StoredTable


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output_table: StoredTable,
    interval: str | None,
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch, then return the contents of ``output_table``.

    The query stops once all available data is processed, unless a trigger ``interval`` (such as '1 minute')
    is given. Its checkpoint is stored next to the tables, so a run in the same directory resumes where the
    last one stopped. An interrupted batch is replayed with the same rows, which is idempotent as long as
    ``process_batch`` only upserts.
    """

    def process_in_scope(batch: DataFrame, _: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    query = (
        stream.writeStream.foreachBatch(process_in_scope)
        .option("checkpointLocation", f"{output_table.path}_stream")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output_table.exists():
        process_batch(create_local_df(output_table.spark, [], stream.schema.toDDL()))
    return output_table.read()


def upsert_newer(table: StoredTable, updates: DataFrame, version_col: str) -> None:
    """Upsert the rows in ``updates`` that have a new key or a higher ``version_col`` than the stored row."""
    if table.exists():
        stored = table.matching(updates).select(
            *table.key, F.col(version_col).alias("_stored")
        )
        is_newer = F.col("_stored").isNull() | (F.col(version_col) > F.col("_stored"))
        updates = (
            updates.join(stored, table.key, "left")
            .where(is_newer)
            .select(updates.columns)
        )
    table.upsert(updates)
