"""Read the corpus tables and filter documents by id."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators.skew import broadcast_if_small, with_running_total
from tickfold.runtime import materialize_step
from tickfold.sources.tables import require_columns

REQUIRED_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source"],
    "labels": ["doc_id", "quality", "toxic"],
    "embeddings": ["vec_id", "embedding", "label"],
    "conversations": ["conv_id", "turn", "role", "text"],
}
# Estimated size of one id in a broadcast hash table.
_BYTES_PER_ID = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and validate that it has its :data:`REQUIRED_COLUMNS`."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(table.columns, REQUIRED_COLUMNS[name], f"table {name}")
    return table


def filter_by_ids(
    docs: DataFrame, ids: DataFrame, how: Literal["semi", "anti"]
) -> DataFrame:
    """Semi- or anti-join ``docs`` with ``ids`` on ``doc_id``. ``ids`` is also counted, so it should be materialized."""
    ids = ids.select("doc_id")
    return docs.join(
        broadcast_if_small(ids, ids.count() * _BYTES_PER_ID), "doc_id", how
    ).to(docs.schema)


def filter_documents(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is flagged ``kept`` by ``filter_fn``, dropping null ids.

    If there are duplicate ids, each row is evaluated separately under a surrogate key ordered by id and then
    by text. This function only shuffles texts in that case, or when there are too many dropped ids to broadcast.
    """
    docs = keyed_docs = docs.where(F.col("doc_id").isNotNull())
    original_id_col = "doc_id"
    if docs.groupBy("doc_id").count().where(F.col("count") > 1).count():
        original_id_col, row_id_col, surrogate_col = (
            f"_{uuid.uuid4().hex}" for _ in range(3)
        )
        indexed = docs.withColumns(
            {
                original_id_col: F.col("doc_id"),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
        row_hash = F.xxhash64(
            F.to_json(F.struct(*(F.col(f"`{name}`") for name in docs.columns)))
        )
        keyed_docs = with_running_total(
            indexed,
            [],
            ["doc_id", "text", row_hash, row_id_col],
            F.lit(1),
            surrogate_col,
        )
        keyed_docs = materialize_step(
            keyed_docs.withColumn("doc_id", F.col(surrogate_col))
        )
    dropped = materialize_step(
        filter_fn(keyed_docs).where(~F.col("kept")).select("doc_id")
    )
    return (
        filter_by_ids(keyed_docs, dropped, "anti")
        .withColumn("doc_id", F.col(original_id_col))
        .to(docs.schema.toNullable())
    )
