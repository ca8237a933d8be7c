"""Approximate nearest neighbour search over return series, using correlation as the similarity.

An inverted file (IVF) index avoids comparing all pairs: series are assigned to cells by nearest
centroid, and each query probes only its nearest cells. The number of probes is calibrated to the
target recall by running an exact search on a small sample of series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.kernels.covariance import center_columns
from tickfold.operators.grouped import (
    Columns,
    Group,
    apply_per_cogroup,
    matrix_to_arrow,
    with_computed_columns,
)
from tickfold.operators.passes import sum_over_partitions
from tickfold.operators.sampling import collect_sample
from tickfold.runtime import (
    PortableBroadcast,
    create_local_df,
    materialize,
    task_count,
    get_task_limit,
)

# Number of series a task compares at a time.
_CHUNK_SIZE = 512


def find_nearest_neighbours(
    series: DataFrame,
    k: int,
    recall: float = 0.98,
    seed: int = 42,
    max_cells: int = 16_384,
    sample_size: int = 256,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each ``symbol`` by correlation of ``ret``, which must have no gaps.

    ``recall`` is the target fraction of true neighbours, measured on ``sample_size`` series. For n series, the index
    has sqrt(n) cells, capped at ``max_cells``, and their centroids are broadcast. Returned correlations are exact.
    """
    spark = series.sparkSession
    # Among identical series, only the first k + 1 by symbol can ever be selected as a substitute.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.xxhash64("ret")).orderBy("symbol")
    )
    candidates = materialize(
        series.withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    n_candidates = candidates.count()
    if not n_candidates:
        return create_local_df(
            spark,
            [],
            "symbol string, substitute_rank int, substitute string, correlation double",
        )
    n_cells = min(math.isqrt(n_candidates), max_cells)
    centroids, cell_sizes = _fit_cells(
        candidates,
        collect_sample(candidates, "symbol", n_candidates, n_cells, seed)["ret"],
    )
    cells = PortableBroadcast(spark, (centroids, cell_sizes))
    indexed = _with_cells(candidates, cells, n_probes=1)
    sample = spark.createDataFrame(
        collect_sample(series, "symbol", n_candidates, sample_size, seed + 1).table
    )
    exact_neighbours = _search(
        _with_cells(sample, cells, n_probes=len(cell_sizes)), indexed, k
    )
    n_probes = (
        math.ceil(
            exact_neighbours.agg(F.percentile("probe_no", recall)).first()[0] or 0
        )
        + 1
    )
    neighbours = _search(
        _with_cells(series, cells, n_probes, min_offers=k + 1), indexed, k
    )
    return neighbours.select("symbol", "substitute_rank", "substitute", "correlation")


def _normalise_rows(returns: np.ndarray) -> np.ndarray:
    """Centre rows and scale them to unit length, so that their dot products are correlations."""
    x = center_columns(returns.T).T
    return x / np.maximum(
        np.linalg.norm(x, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _quantise_rows(returns: np.ndarray) -> np.ndarray:
    """Quantise normalised rows to integers. Their sums and products are exact, so cells never depend on batching."""
    return np.nan_to_num(np.rint(_normalise_rows(returns) * 2**16))


def _fit_cells(
    candidates: DataFrame, initial_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means iteration and return the updated centroids and the number of series assigned to each."""

    def sum_by_cell(
        batches: Iterator[pa.RecordBatch], centroids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1))
        for chunk in (
            chunk for batch in batches for chunk in Group(batch).slices(_CHUNK_SIZE)
        ):
            points = _quantise_rows(chunk["ret"])
            np.add.at(
                sums,
                (points @ centroids.T).argmax(axis=1),
                np.column_stack([points, np.ones(len(points))]),
            )
        return ((int(cell), sums[cell]) for cell in np.flatnonzero(sums[:, -1]))

    n_partitions = candidates.rdd.getNumPartitions()
    sums = sum_over_partitions(
        candidates, n_partitions, sum_by_cell, _quantise_rows(initial_centroids)
    )
    centroids = _quantise_rows(np.stack([sums[cell][:-1] for cell in sorted(sums)]))
    sums = sum_over_partitions(candidates, n_partitions, sum_by_cell, centroids)
    return centroids, np.array(
        [sums[cell][-1] if cell in sums else 0 for cell in range(len(centroids))]
    )


def _with_cells(
    series: DataFrame, cells: PortableBroadcast, n_probes: int, min_offers: int = 0
) -> DataFrame:
    """Add each series' ``n_probes`` nearest ``cells`` and materialize the result.

    More cells are included if needed to cover at least ``min_offers`` candidates.
    """

    def rank_cells(chunk: Group) -> Columns:
        centroids, cell_sizes = cells.value
        nearest = np.argsort(
            -(_quantise_rows(chunk["ret"]) @ centroids.T), axis=1, kind="stable"
        )
        n_selected = np.maximum(
            (cell_sizes[nearest].cumsum(axis=1) < min_offers).sum(axis=1) + 1, n_probes
        )
        return {
            "nearest": matrix_to_arrow(nearest[:, : n_selected.max()]),
            "n_taken": n_selected,
        }

    ranked = with_computed_columns(
        series, rank_cells, "nearest array<int>, n_taken int", size=_CHUNK_SIZE
    )
    return materialize(
        ranked.select(
            "symbol", "ret", F.slice("nearest", 1, F.col("n_taken")).alias("cells")
        )
    )


def _search(queries: DataFrame, indexed: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches within its ``cells``, with the ``probe_no`` that found each match.

    Large cells are split into tiles by hashing queries into rows and indexed series into columns.
    """
    spark = queries.sparkSession
    queries = queries.select(
        "symbol", "ret", F.posexplode("cells").alias("probe_no", "cell")
    )
    indexed = indexed.select("symbol", "ret", F.explode("cells").alias("cell"))
    n_buckets = F.ceil(F.count("*") / get_task_limit(spark, "symbolsPerTile"))
    grid_shapes = queries.groupBy("cell").agg(n_buckets.alias("n_rows"))
    # Safe to broadcast: there are at most max_cells rows.
    grid_shapes = F.broadcast(
        grid_shapes.join(
            indexed.groupBy("cell").agg(n_buckets.alias("n_columns")), "cell"
        )
    )
    tile_keys = ["cell", "tile_row", "tile_column"]

    def hash_to_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("symbol"), F.col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def partition_by_tile(df: DataFrame, row: Column, column: Column) -> DataFrame:
        tiled = df.join(grid_shapes, "cell").select(
            *df.columns, row.alias("tile_row"), column.alias("tile_column")
        )
        return tiled.repartition(task_count(spark), *tile_keys)

    def search_tile(tile_queries: Group, candidates: Group) -> Iterator[Columns]:
        if len(candidates):
            candidates = Group(candidates.table.sort_by("symbol"))
            symbols = candidates["symbol"]
            unit_vectors = _normalise_rows(candidates["ret"])
            for chunk in tile_queries.slices(_CHUNK_SIZE):
                correlation = np.clip(
                    _normalise_rows(chunk["ret"]) @ unit_vectors.T, -1, 1
                )
                top_indices = np.argpartition(
                    -correlation, min(k, len(candidates) - 1), axis=1
                )[:, : k + 1]
                yield {
                    "symbol": chunk["symbol"][:, None],
                    "probe_no": chunk["probe_no"][:, None],
                    "substitute": symbols[top_indices],
                    "correlation": np.take_along_axis(correlation, top_indices, axis=1),
                }

    sides = partition_by_tile(
        queries, hash_to_bucket("n_rows"), explode_buckets("n_columns")
    ), partition_by_tile(
        indexed, explode_buckets("n_rows"), hash_to_bucket("n_columns")
    )
    schema = "symbol string, probe_no int, substitute string, correlation double"
    matches = apply_per_cogroup(*sides, tile_keys, "symbol", search_tile, schema).where(
        F.col("symbol") != F.col("substitute")
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("correlation"), "substitute")
    )
    return matches.withColumn("substitute_rank", rank).where(
        F.col("substitute_rank") <= k
    )
