"""Inner-product nearest neighbour search using randomly rotated one-bit codes (Gao and Long, 2024).

Each vector's residual from the mean is randomly rotated and quantised to one sign bit per coordinate.
With two correction scalars, these bits give an unbiased estimate of the inner product with any query,
and a third scalar bounds the error. Only vectors whose upper bound reaches a query's current k-th best
score are reranked using their original values.

The index is materialised once and never shuffled. Queries are broadcast in batches of bounded size,
and each task keeps only the top k per query. Duplicate vectors tie on every query, so only those with
the smallest ids in a batch are compared, which keeps heavily duplicated data cheap to search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.llm.sampling import bounded_sample
from tickfold.operators.grouped import Columns, Group, with_computed_columns
from tickfold.operators.records import pack_records, unpack_records
from tickfold.runtime import (
    PortableBroadcast,
    materialize_step,
    spread,
    task_count,
    get_task_limit,
)

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Batch sizes: queries and vectors per block of estimates, and elements per chunk of exact inner products.
_QUERIES_AT_ONCE = 512
_VECTORS_AT_ONCE = 1024
_NUMBERS_AT_ONCE = 2**15
# Inner products of vectors with norms in this range neither overflow nor underflow in float32.
_FLOAT32_SAFE_NORM_RANGE = 1e-12, 1e12


class Quantiser(NamedTuple):
    """One-bit quantiser defined by the vectors' ``centre`` and a random ``rotation`` with one row per dimension."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, least_bits: int, seed: int) -> Quantiser:
        """Build a quantiser that zero-pads vectors to whole 64-bit words, and to ``least_bits`` for better accuracy."""
        n_bits = 64 * math.ceil(max(len(centre), least_bits) / 64)
        basis, triangular = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(n_bits, len(centre)))
        )
        return cls(centre, (basis * np.sign(triangular.diagonal())).T)

    @property
    def layout(self) -> np.dtype:
        """The dtype of a code: sign bits, debiasing ``scale``, the residual's product with the centre, and error."""
        scalars = [(name, "f8") for name in ("scale", "along_centre", "error")]
        return np.dtype([("bits", "u1", (self.rotation.shape[1] // 8,)), *scalars])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Quantise each row of a matrix into a code."""
        residuals = vectors - self.centre
        codes = np.zeros(len(vectors), self.layout)
        rotated = residuals @ self.rotation
        codes["bits"], codes["along_centre"] = (
            np.packbits(rotated > 0, axis=1),
            residuals @ self.centre,
        )
        codes["scale"] = np.vecdot(residuals, residuals) / np.maximum(
            abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        codes["error"] = np.linalg.norm(self.offsets(codes) - residuals, axis=1)
        return codes

    def offsets(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct residuals. Each is off by ``error``, in a random direction orthogonal to the true residual."""
        return (
            (2.0 * np.unpackbits(codes["bits"], axis=1) - 1)
            @ self.rotation.T
            * codes["scale"][:, None]
        )

    def query_terms(self, queries: np.ndarray, deviations: float) -> np.ndarray:
        """Return rows whose products with :meth:`code_terms` are the estimates plus ``deviations`` standard errors.

        ``deviations`` is capped at ``sqrt(dimension - 1)``, which no error can exceed. The last term
        bounds the float32 rounding error of the product.
        """
        residuals = queries - self.centre
        sqrt_dof = math.sqrt(max(len(self.centre) - 1, 1))
        norms = np.linalg.norm(residuals, axis=1)
        norm_bounds = norms + np.linalg.norm(self.centre)
        margin = min(deviations / sqrt_dof, 1) * norms
        rounding_error = (len(self.centre) + 8) * 2.0**-23 * norm_bounds
        terms = np.column_stack(
            [
                residuals,
                queries @ self.centre,
                np.ones(len(queries)),
                margin,
                rounding_error,
            ]
        )
        return _downcast_if_safe(terms, norm_bounds)

    def code_terms(self, codes: np.ndarray) -> np.ndarray:
        """Return one column per code, to be multiplied with :meth:`query_terms`."""
        residuals = self.offsets(codes)
        norm_bounds = np.linalg.norm(residuals, axis=1) + np.linalg.norm(self.centre)
        terms = np.vstack(
            [
                residuals.T,
                np.ones(len(codes)),
                codes["along_centre"],
                codes["error"],
                norm_bounds,
            ]
        )
        return _downcast_if_safe(terms, norm_bounds)


class BitIndex(NamedTuple):
    """Search index whose materialised ``rows`` hold ``vec_id``, ``embedding`` and ``code`` for each valid vector."""

    quantiser: Quantiser
    rows: DataFrame

    def search(
        self, queries: DataFrame, k: int, *, deviations: float = 3.0
    ) -> DataFrame:
        """Return the top ``k`` neighbours found per ``query_id``: ``vec_id``, exact ``score`` and 1-based ``rank``.

        ``queries`` have the same columns and validity rules as the indexed vectors. A query never matches
        its own id, ties go to the smaller id, and if there are fewer than ``k`` other vectors all are
        returned. Queries are deduplicated by id, keeping the smallest vector in sort order.

        ``deviations`` is the width of the error bounds in standard errors. At 3, a borderline neighbour is
        missed about once in 700 times and closer ones less often. At infinity the search is exact.
        """
        if k < 1 or deviations <= 0:
            raise ValueError("k and the width of the error bounds must be positive")
        spark = queries.sparkSession
        dimension = len(self.quantiser.centre)
        queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        queries = materialize_step(_pad_or_truncate(queries, dimension))
        # For each query, a task holds its vector, its terms and its top-k ids and scores in memory.
        n_batches = (
            queries.count()
            * 16
            * (dimension + k)
            // get_task_limit(spark, "broadcastBytes")
            + 1
        )
        batch_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_batches))
        results = [
            self._nearest(queries.where(batch_id == i), k, deviations)
            for i in range(n_batches)
        ]
        return reduce(DataFrame.union, results)

    def measure_recall(
        self,
        queries: DataFrame,
        k: int,
        *,
        deviations: float = 3.0,
        n_queries: int = 1000,
    ) -> float:
        """Return recall@k against an exact search on ``n_queries`` sampled queries, or 1 if there are no neighbours."""
        sample = materialize_step(
            bounded_sample(_filter_valid_vectors(queries), "vec_id", n_queries, 0)
        )
        approximate, exact = (
            self.search(sample, k, deviations=width) for width in (deviations, math.inf)
        )
        return 1 - exact.join(
            approximate, ["query_id", "vec_id"], "anti"
        ).count() / max(exact.count(), 1)

    def _nearest(self, queries: DataFrame, k: int, deviations: float) -> DataFrame:
        """Broadcast one batch of queries and materialise their nearest neighbours."""
        spark = queries.sparkSession
        quantiser = self.quantiser
        broadcast_queries = PortableBroadcast(spark, queries.toArrow())

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            collectors = [
                TopKCandidates(quantiser, chunk, k, deviations)
                for chunk in Group(broadcast_queries.value).slices(_QUERIES_AT_ONCE)
            ]
            for block in (
                block
                for batch in batches
                for block in prune_duplicate_candidates(Group(batch), k).slices(
                    _VECTORS_AT_ONCE
                )
            ):
                terms = quantiser.code_terms(
                    unpack_records([block.table["code"]], quantiser.layout)
                )
                ids = block["vec_id"]
                vectors = block["embedding"].astype(float)
                for collector in collectors:
                    collector.offer(ids, terms, vectors)
            return (collector.hits() for collector in collectors)

        # Larger partitions raise each query's score threshold, so tasks rerank and emit fewer vectors.
        hits = (
            spread(self.rows)
            .coalesce(task_count(spark))
            .mapInArrow(search_partition, _HIT_SCHEMA)
        )
        rank = (
            F.row_number()
            .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
            .alias("rank")
        )
        neighbours = materialize_step(
            hits.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)
        )
        broadcast_queries.release()
        return neighbours


class TopKCandidates:
    """Task-local running top ``k`` for a chunk of queries. ``n_reranked`` counts the exact inner products computed."""

    def __init__(self, quantiser: Quantiser, queries: Group, k: int, deviations: float):
        self._quantiser = quantiser
        self._deviations = deviations
        self._k = k
        self._own = queries["vec_id"]
        self._queries = queries["embedding"].astype(float)
        self._upper_terms = quantiser.query_terms(self._queries, deviations)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), -np.inf)
        self.n_reranked = 0

    def offer(self, ids: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
        """Prune a block of vectors by the upper bounds from their code ``terms``, and rerank the rest."""
        threshold = self._scores[:, -1]
        upper_bounds = self._upper_terms @ terms
        # Until every query has k results, take the threshold from the k vectors with the highest upper bounds.
        if np.isinf(threshold).any() and len(ids) >= self._k:
            not_self = self._own[:, None] != ids
            vec_idx = np.argpartition(
                np.where(not_self, upper_bounds, -np.inf), -self._k, axis=1
            )[:, -self._k :].ravel()
            query_idx = np.arange(len(vec_idx)) // self._k
            initial_scores = np.where(
                not_self[query_idx, vec_idx],
                self._products(query_idx, vectors, vec_idx),
                -np.inf,
            )
            threshold = np.maximum(
                threshold, initial_scores.reshape(-1, self._k).min(axis=1)
            )
        # Rounding is monotonic, so a bound that reaches the threshold also reaches the rounded threshold.
        with np.errstate(over="ignore"):
            query_idx, vec_idx = np.divmod(
                np.flatnonzero(
                    upper_bounds >= threshold[:, None].astype(upper_bounds.dtype)
                ),
                len(ids),
            )
        hit_ids = ids[vec_idx]
        scores = self._products(query_idx, vectors, vec_idx)
        kth_scores = self._scores[query_idx, -1]
        qualifies = (hit_ids != self._own[query_idx]) & (
            (scores > kth_scores)
            | ((scores == kth_scores) & (hit_ids < self._ids[query_idx, -1]))
        )
        self._merge(query_idx[qualifies], hit_ids[qualifies], scores[qualifies])

    def hits(self) -> pa.RecordBatch:
        """Return one row for each query and vector in its top k."""
        filled = self._scores > -np.inf
        query_id = np.repeat(self._own, filled.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": query_id,
                "vec_id": self._ids[filled],
                "score": self._scores[filled],
            }
        )

    def _products(
        self, query_idx: np.ndarray, vectors: np.ndarray, vec_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, always summing in the same order so that identical vectors tie."""
        self.n_reranked += len(query_idx)
        products = np.empty(len(query_idx))
        chunk_size = _NUMBERS_AT_ONCE // vectors.shape[1] + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_idx), chunk_size)
        ):
            terms = self._queries.take(query_idx[chunk], axis=0)
            terms *= vectors.take(vec_idx[chunk], axis=0)
            terms.sum(axis=1, out=products[chunk])
        return products

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Append candidates to each query's top k, then sort and truncate it. Candidates must be ordered by query."""
        updated, starts, counts = np.unique(
            query_idx, return_index=True, return_counts=True
        )
        row_idx = np.repeat(np.arange(len(updated)), counts)
        pad_shape = (len(updated), counts.max(initial=0))
        all_ids = np.hstack([self._ids[updated], np.zeros(pad_shape, np.int64)])
        all_scores = np.hstack([self._scores[updated], np.full(pad_shape, -np.inf)])
        col_idx = self._k + np.arange(len(query_idx)) - starts[row_idx]
        all_ids[row_idx, col_idx], all_scores[row_idx, col_idx] = ids, scores
        top_k_idx = (
            np.arange(len(updated))[:, None],
            np.lexsort((all_ids, -all_scores))[:, : self._k],
        )
        self._ids[updated], self._scores[updated] = (
            all_ids[top_k_idx],
            all_scores[top_k_idx],
        )


def prune_duplicate_candidates(rows: Group, k: int) -> Group:
    """Keep only the rows with the ``k + 1`` smallest ids in each group of identical vectors.

    The rest lose every tie and cannot reach the top ``k``, even if one of those ids is the query's own.
    """
    if len(rows) <= k + 1:
        return rows
    vectors, ids = rows["embedding"], rows["vec_id"]
    group_ids = (
        pack_records(vectors.ravel(), np.arange(len(rows)) * vectors.shape[1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort((ids, group_ids))
    is_group_start = np.diff(group_ids[order], prepend=-1) != 0
    dense_rank = np.cumsum(is_group_start | (ids[order] != np.roll(ids[order], 1)))
    keep_mask = np.empty(len(rows), bool)
    keep_mask[order] = (
        dense_rank - np.maximum.accumulate(dense_rank * is_group_start) <= k
    )
    return rows.where(keep_mask)


def build_bit_index(
    vectors: DataFrame, *, least_bits: int = 256, seed: int = 0
) -> BitIndex:
    """Quantise each ``embedding`` relative to the global mean and index it by ``vec_id``, without sampling.

    Rows with a null id are dropped, as are vectors that are null, empty, all zeros or contain a null or
    non-finite value. Vectors are zero-padded to the largest dimension. Rows with duplicate ids are all
    indexed. Extra columns are ignored regardless of name, and an empty index returns no results.
    """
    vectors = spread(_filter_valid_vectors(vectors))
    elements = vectors.select(F.posexplode("embedding").alias("place", "value"))
    sums = Group(
        elements.groupBy("place")
        .agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
        .toArrow()
    )
    centre = np.bincount(
        sums["place"], sums["sum"] / sums["n"].max(initial=1), minlength=1
    ).astype(float)
    quantiser = Quantiser.around(centre, least_bits, seed)

    def encode_batch(batch: Group) -> Columns:
        return {
            "code": pack_records(
                quantiser.encode(batch["embedding"].astype(float)),
                np.arange(len(batch)),
            )
        }

    return BitIndex(
        quantiser,
        materialize_step(
            with_computed_columns(
                _pad_or_truncate(vectors, len(centre)), encode_batch, "code binary"
            )
        ),
    )


def _downcast_if_safe(terms: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Cast ``terms`` to float32 for cheaper estimates if ``norms`` rule out overflow and underflow."""
    return (
        terms.astype(np.float32)
        if (
            (_FLOAT32_SAFE_NORM_RANGE[0] < norms)
            & (norms < _FLOAT32_SAFE_NORM_RANGE[1])
        ).all()
        else terms
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return df.where(
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _pad_or_truncate(vectors: DataFrame, dimension: int) -> DataFrame:
    """Zero-pad or truncate vectors to the index dimension. Inner products with indexed vectors are unaffected."""
    padding = F.array_repeat(F.lit(0).cast("float"), dimension - F.size("embedding"))
    return vectors.withColumn(
        "embedding", F.slice(F.concat("embedding", padding), 1, dimension)
    )
