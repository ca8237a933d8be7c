"""Near-duplicate text detection: a Jaccard similarity self-join on word n-grams, using MinHash LSH.

Documents with identical n-gram sets are deduplicated first. The rest are shuffled by band hash, and
each bucket is identified by its minimum document id, called its anchor. Near-duplicates collide in
many bands but share few anchors, so a document's n-grams are shuffled once per anchor instead of once
per band or candidate pair. Each pair is verified only once, under the anchor of its first shared band.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.kernels.hashing import scramble
from tickfold.llm.links import (
    Similarity,
    group_by_fingerprint,
    compare_groups,
    skew_join_totals,
    summarize_links,
    select_representatives,
)
from tickfold.llm.tables import filter_by_ids, filter_documents
from tickfold.llm.text import (
    GOLDEN_RATIO_64,
    TextBatch,
    map_slices,
    map_texts,
    lengths_to_offsets,
    expand_spans,
    sum_segments,
)
from tickfold.operators.grouped import Columns, Group, matrix_to_arrow
from tickfold.runtime import materialize_step, spread

_NGRAMS_PER_TILE_SIDE = 2**19
_NGRAMS_PER_BATCH = 2048


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the number of bands and the largest number of rows per band that achieve ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows_per_band in range(max_hashes, 0, -1):
        miss_prob = 1 - threshold**rows_per_band
        if miss_prob ** (max_hashes // rows_per_band) <= 1 - recall:
            return (
                math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1
            ), rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def jaccard_join(
    docs: DataFrame,
    *,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_links``, ``class_id`` (min id in its connected component) and ``kept``.

    Two documents are linked if their sets of ASCII-lowercased word ``n``-grams have a Jaccard similarity
    of at least ``threshold``. A pair exactly at the threshold is found with probability ``recall`` and
    more similar pairs with higher probability; pairs below it are never linked. N-grams are stored as
    64-bit hashes. Bucket sizes and links per document are not capped: large buckets are split into
    tiles of about ``tile_rows`` by ``tile_rows`` documents.

    A text with fewer than ``n`` words is a single n-gram, and a text with no words is never linked.
    Rows with the same id count once, rows with a null id are dropped, and empty input gives empty output.
    Texts are never truncated, and other columns are ignored regardless of name.
    """
    n_bands, rows_per_band = choose_bands(threshold, recall, max_hashes)
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(n_bands, rows_per_band), dtype=np.uint32
        )
        | 1
    )
    docs = spread(docs.select(F.col("doc_id").cast("bigint"), "text"))

    def compute_sketches(texts: TextBatch) -> dict:
        sets = ngram_sets(texts, n)
        bands = matrix_to_arrow(_band_hashes(sets, multipliers))
        return {
            "fingerprint": _fingerprints(sets),
            "size": list(map(len, sets)),
            "bands": bands,
        }

    def pack_ngram_sets(texts: TextBatch) -> dict:
        sets = ngram_sets(texts, n)
        return {
            "fingerprint": _fingerprints(sets),
            "ngrams": [ngrams.tobytes() for ngrams in sets],
        }

    def verify_pairs(right: Group, left: Group, pair_mask: np.ndarray) -> np.ndarray:
        pair_mask = pair_mask & _is_first_shared_bucket(
            left["anchors"], right["anchors"], left.first("anchor")
        )
        rows = pair_mask.any(axis=1)
        columns = pair_mask.any(axis=0)
        if rows.any():
            pair_mask[np.ix_(rows, columns)] &= (
                _pairwise_jaccard(left["ngrams"][rows], right["ngrams"][columns])
                >= threshold
            )
        return pair_mask

    def is_near_centre(sample: Group, members: Group) -> np.ndarray:
        # Two sets that contain a and b of the centre's n-grams have at least a + b - len(centre) in common.
        ngrams, doc_freqs = np.unique(
            np.frombuffer(b"".join(sample["ngrams"]), np.uint64), return_counts=True
        )
        centre = ngrams[2 * doc_freqs > len(sample)]
        sizes = np.array([len(packed) // 8 for packed in members["ngrams"]])
        overlap = sum_segments(
            np.isin(np.frombuffer(b"".join(members["ngrams"]), np.uint64), centre),
            lengths_to_offsets(sizes),
        )
        return (1 + threshold) * (overlap - len(centre) / 2) > threshold * sizes * (
            1 + 1e-12
        )

    sketches = map_texts(
        docs, compute_sketches, "fingerprint binary, size bigint, bands array<bigint>"
    )
    sketches = materialize_step(sketches.withColumnRenamed("doc_id", "id"))
    members = group_by_fingerprint(sketches)
    candidates = materialize_step(
        _with_anchors(select_representatives(sketches, members), n_bands)
    )

    candidate_docs = filter_by_ids(
        docs, candidates.select(F.col("node").alias("doc_id")), "semi"
    )
    sets = map_texts(
        candidate_docs, pack_ngram_sets, "fingerprint binary, ngrams binary"
    ).withColumnRenamed("doc_id", "id")
    payloads = select_representatives(sets, candidates).select(
        "node", "copies", "anchors", "ngrams"
    )
    load = F.least(
        F.greatest(F.col("size") / _NGRAMS_PER_TILE_SIDE, F.lit(1 / tile_rows)),
        F.lit(1.0),
    )
    anchor = F.explode("shared_anchors").alias("anchor")
    entries = candidates.select(
        anchor, "node", load.alias("load"), F.lit(True).alias("resident")
    )
    similarity = Similarity(
        lambda right: partial(verify_pairs, right),
        is_near_centre,
        partial(_find_dissimilar_nodes, threshold=threshold),
    )
    summary = summarize_links(
        members, compare_groups(entries, ["anchor"], payloads, similarity)
    )
    return summary.toDF("doc_id", "n_links", "class_id").withColumn(
        "kept", F.col("doc_id") == F.col("class_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, per :func:`jaccard_join` component: the smallest id, with ties broken by text."""
    return filter_documents(docs, lambda df: jaccard_join(df, **options))


def ngram_sets(texts: TextBatch, n: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's word n-grams, in ascending order."""
    words = texts.lowered().tokens()
    n_words = np.diff(words.bounds)
    # Zero padding stops n-grams from spanning two texts and completes the n-gram of a text with fewer than n words.
    starts = words.bounds[:-1] + n * np.arange(len(texts))
    padded = np.zeros(words.bounds[-1] + n * (len(texts) + 1), np.uint64)
    padded[expand_spans(starts, n_words)] = words.hashes()
    hashes = np.zeros(len(padded) - n, np.uint64)
    for offset in range(n):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset - n]
    hashes = scramble(hashes)
    ends = starts + np.maximum(n_words - n + 1, n_words > 0)
    return [
        _deduplicate_sorted(np.sort(hashes[start:end]))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _fingerprints(sets: list[np.ndarray]) -> list[bytes | None]:
    return [
        hashlib.sha256(ngrams).digest()[:16] if len(ngrams) else None for ngrams in sets
    ]


def _band_hashes(sets: list[np.ndarray], multipliers: np.ndarray) -> np.ndarray:
    """Hash each band of each set's MinHash signature, which is computed from permutations of the odd 32-bit integers."""
    signatures = np.full((len(sets), multipliers.size), 2**32 - 1, np.uint32)
    for signature, ngrams in zip(signatures, sets):
        odd_hashes = ngrams.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _NGRAMS_PER_BATCH):
            permuted = (
                multipliers.reshape(-1, 1)
                * odd_hashes[start : start + _NGRAMS_PER_BATCH]
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
    bands = np.arange(len(multipliers), dtype=np.uint64)
    for row in signatures.reshape(len(sets), *multipliers.shape).transpose(2, 0, 1):
        bands = scramble(bands * GOLDEN_RATIO_64 + row)
    return bands.view(np.int64)


def _with_anchors(nodes: DataFrame, n_bands: int) -> DataFrame:
    """Return the nodes that share a bucket with another node, with their anchors.

    ``anchors`` has one anchor per band, which is the node itself for a singleton bucket.
    ``shared_anchors`` has the distinct anchors of the node's shared buckets.
    """
    banded = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("nodes")
    )
    collisions = skew_join_totals(banded, buckets.where(F.col("nodes") > 1), ["bucket"])
    band_anchors = collisions.groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("band", "anchor"))).alias("met")
    )
    anchors = F.transform(
        F.lit(list(range(n_bands))),
        lambda band: F.coalesce(F.try_element_at("met", band), "node"),
    )
    columns = {
        "anchors": anchors,
        "shared_anchors": F.array_distinct(F.map_values("met")),
    }
    return nodes.join(band_anchors, "node").withColumns(columns).drop("bands", "met")


def _find_dissimilar_nodes(payloads: DataFrame, threshold: float) -> DataFrame:
    """Find the nodes with so many n-grams unique within ``payloads`` that no two of these nodes can be linked.

    The intersection of two linked sets is at least ``2 * threshold / (1 + threshold)`` of their mean size.
    """

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        sets = TextBatch.of(batch["text"])
        ngrams, first_index, counts = np.unique(
            np.frombuffer(sets.data, np.int64), return_index=True, return_counts=True
        )
        rows = np.searchsorted(sets.offsets // 8, first_index, "right") - 1
        yield {
            "ngram": ngrams,
            "n": counts,
            "node": batch["node"].take(rows),
            "size": np.diff(sets.offsets)[rows] // 8,
        }

    sets = payloads.select("node", F.col("ngrams").alias("text"))
    ngram_counts = map_slices(
        sets, count_ngrams, "ngram bigint, n bigint, node bigint, size bigint"
    ).groupBy("ngram")
    ngram_counts = ngram_counts.agg(
        F.sum("n").alias("n"), F.min("node").alias("node"), F.min("size").alias("size")
    )
    unique_counts = ngram_counts.where(F.col("n") == 1).groupBy("node", "size").count()
    return unique_counts.where(
        (1 + threshold) * F.col("count") > (1 - threshold + 1e-12) * F.col("size")
    ).select("node")


def _is_first_shared_bucket(
    left: np.ndarray, right: np.ndarray, anchor: int
) -> np.ndarray:
    """Return a mask of the pairs whose first shared bucket has the given anchor."""
    same_anchor = left[:, None, :] == right[None, :, :]
    return same_anchor.any(axis=2) & (
        np.take_along_axis(left, same_anchor.argmax(axis=2), axis=1) == anchor
    )


def _pairwise_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity between each packed set in ``left`` and each in ``right``.

    Intersection sizes are computed by multiplying indicator matrices over the n-grams that occur on both sides.
    """
    sizes = np.array([len(packed) // 8 for packed in (*left, *right)])
    ngrams = np.frombuffer(b"".join((*left, *right)), np.uint64)
    order = np.argsort(ngrams)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    ngrams = ngrams[order]
    columns = np.concatenate([[0], np.cumsum(ngrams[1:] != ngrams[:-1])])
    left_counts = np.bincount(columns, set_ids < len(left))
    is_shared = (left_counts > 0) & (left_counts < np.bincount(columns))
    set_ids = set_ids[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersections = np.zeros((len(left), len(right)))
    for first_column in range(0, is_shared.sum(), _NGRAMS_PER_BATCH):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _NGRAMS_PER_BATCH]
        )
        indicators = np.zeros(
            (len(sizes), columns[end - 1] - first_column + 1), np.float32
        )
        indicators[set_ids[start:end], columns[start:end] - first_column] = 1
        intersections += indicators[: len(left)] @ indicators[len(left) :].T
    return intersections / (
        sizes[: len(left), None] + sizes[len(left) :] - intersections
    )
