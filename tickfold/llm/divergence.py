"""Measure vocabulary divergence between the sources of each language, with late materialization of term strings.

Terms are counted, compared and ranked by fixed-width digest. The first pass shuffles only digests
and document frequencies, which prunes the long tail of rare terms. The second pass materializes
per-slice counts of the remaining terms, with the term text in a column that count aggregation never
reads. Hash collisions are detected by comparing each digest's min and max text, and colliding terms
get separate keys. Text is joined back only for the few terms that can appear in the output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.llm.sieve import BloomFilter
from tickfold.llm.text import TextBatch, map_slices, lengths_to_offsets
from tickfold.llm.vocabulary import Vocabulary
from tickfold.operators.grouped import Columns, Group, apply_per_cogroup
from tickfold.runtime import run_concurrently, materialize_step, spread

# Probabilities are fixed-point integers in units of 1e-9.
PROBABILITY_SCALE = 10**9
# A term is a run of ASCII letters and non-ASCII characters.
_IS_LETTER_BYTE = bytes(byte > 127 or chr(byte).isalpha() for byte in range(256))
# Composite key of a term. The split column distinguishes terms whose digests collide.
_TERM_KEYS = ["lang", "digest", "split"]
_GROUP_KEYS = ["lang", "source"]
_TERMS_PER_TILE = 4096


def compute_source_divergence(
    docs: DataFrame,
    *,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    digest_bits: int = 64,
    sources_per_tile: int = 256,
) -> DataFrame:
    """Compare term distributions by ``lang`` and ``source``, returning ``part``, ``item``, ``value`` and ``rank``.

    Terms are ASCII-lowercased. A language's vocabulary is the V terms that occur in at least
    ``min_documents`` of its rows. Within a source, or the whole language, a term's scaled probability is
    ``1 + floor(10^9 * (count + smoothing) / (N + smoothing * V))``, where N is the total count of vocabulary terms.

    - Part 'pair' lists every other source of the language, with the L1 distance between the two
      sources' term distributions.
    - Part 'term' lists the source's ``top_terms`` terms whose probability most exceeds the language's.

    Ranks start at 1 per source and part, ordered by descending value and then by item in UTF-8 order.
    Results are exact for any ``digest_bits``; narrower digests only collide more often.

    A null text, language or source is treated as ''. Every row counts as a document, including duplicates,
    and texts are never truncated. A source without terms still gets 'pair' rows, with value 0 if the
    vocabulary is empty. Other columns are ignored regardless of name. Empty input gives empty output.
    """
    if (
        not 1 <= digest_bits <= 64
        or min(min_documents, smoothing, top_terms, sources_per_tile) < 1
    ):
        raise ValueError(
            "a digest has 1 to 64 bits, and all other settings must be at least 1"
        )
    docs = docs.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in (*_GROUP_KEYS, "text")
        )
    )
    texts = spread(docs)
    mask = np.uint64(2**digest_bits - 1)
    partial_counts = materialize_step(
        _count_terms(
            texts, mask, BloomFilter(_find_frequent_digests(texts, mask, min_documents))
        )
    )
    partial_counts, terms = _resolve_hash_collisions(partial_counts, min_documents)

    source_counts = (
        partial_counts.select(*_TERM_KEYS, F.inline("counts"))
        .groupBy(*_TERM_KEYS, "source")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize_step(
        source_counts.join(terms.select(*_TERM_KEYS, "n_in_lang"), _TERM_KEYS)
    )
    groups = materialize_step(_groups(docs, counts, terms, smoothing, sources_per_tile))
    source_prob = _share("n", "total", smoothing)
    prob_diff = source_prob - _share("n_in_lang", "total_in_lang", smoothing)
    term_probs = counts.join(groups, _GROUP_KEYS).withColumns(
        {"share": source_prob, "value": prob_diff}
    )

    jobs = (
        lambda: _compute_pairwise_distances(term_probs, groups),
        lambda: _select_top_terms(term_probs, terms, top_terms),
    )
    pairs, distinctive_terms = run_concurrently(
        docs.sparkSession, lambda part: part(), jobs
    )
    return _rank_items(pairs, "pair").union(
        _rank_items(distinctive_terms, "term").where(F.col("rank") <= top_terms)
    )


def _count_document_frequencies(part: pa.RecordBatch) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary of a slice and the document frequency of each term."""
    vocab = Vocabulary.of(
        TextBatch.of(part["text"]).lowered(), part["lang"], _IS_LETTER_BYTE
    )
    term_doc_keys = np.sort(vocab.word * len(part) + vocab.row)
    return vocab, np.bincount(
        term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0] // len(part)
    )


def _find_frequent_digests(
    docs: DataFrame, mask: np.uint64, min_documents: int
) -> DataFrame:
    """Materialize the digests that reach ``min_documents``. Collisions only overcount, so no frequent term is missed."""

    def count_slice(part: pa.RecordBatch) -> Iterator[Columns]:
        vocab, n_docs = _count_document_frequencies(part)
        yield {"digest": (vocab.digest & mask).view(np.int64), "n_docs": n_docs}

    by_digest = map_slices(
        docs.drop("source"), count_slice, "digest bigint, n_docs bigint"
    ).groupBy("digest")
    frequent_digests = by_digest.agg(F.sum("n_docs").alias("n_docs")).where(
        F.col("n_docs") >= min_documents
    )
    return materialize_step(frequent_digests.select("digest"))


def _count_terms(
    docs: DataFrame, mask: np.uint64, frequent_digests: BloomFilter
) -> DataFrame:
    """Return one row per slice and frequent term, with its document frequency, total count and ``counts`` by source."""

    def count_slice(part: pa.RecordBatch) -> Iterator[Columns]:
        (vocab, n_docs), sources = (
            _count_document_frequencies(part),
            part["source"].dictionary_encode(),
        )
        digest = vocab.digest & mask
        n_sources = len(sources.dictionary)
        is_candidate = frequent_digests.passes(digest)
        term_source_keys = (
            vocab.word * n_sources + sources.indices.to_numpy()[vocab.row]
        )
        term_source_keys, n = np.unique(
            term_source_keys[is_candidate[vocab.word]], return_counts=True
        )
        by_source = pa.StructArray.from_arrays(
            [sources.dictionary.take(term_source_keys % n_sources), n], ["source", "n"]
        )
        offsets = lengths_to_offsets(
            np.bincount(term_source_keys // n_sources, minlength=len(is_candidate))[
                is_candidate
            ]
        )
        yield {
            "lang": part["lang"].take(vocab.row[vocab.example[is_candidate]]),
            "digest": digest[is_candidate].view(np.int64),
            "term": vocab.spelling.filter(is_candidate),
            "n_docs": n_docs[is_candidate],
            "n_in_lang": np.bincount(vocab.word)[is_candidate],
            "counts": pa.ListArray.from_arrays(offsets.astype(np.int32), by_source),
        }

    counts_schema = "n_docs bigint, n_in_lang bigint, counts array<struct<source: string, n: bigint>>"
    return map_slices(
        docs, count_slice, f"lang string, digest bigint, term binary, {counts_schema}"
    )


def _resolve_hash_collisions(
    partial_counts: DataFrame, min_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return the partial counts with a ``split`` column that separates colliding terms, and the materialized vocabulary.

    When a key's min and max text differ, each of the two gets its own key, and any terms
    between them are checked again in the next iteration.
    """
    partial_counts = partial_counts.withColumn("split", F.lit(0))
    term = F.col("term")
    totals = [F.sum(name).alias(name) for name in ("n_docs", "n_in_lang")]
    while True:
        terms = partial_counts.groupBy(*_TERM_KEYS).agg(
            F.min(term).alias("least"), F.max(term).alias("greatest"), *totals
        )
        terms = materialize_step(terms.where(F.col("n_docs") >= min_documents))
        collisions = terms.where(F.col("least") != F.col("greatest")).select(
            *_TERM_KEYS, "least", "greatest"
        )
        if collisions.count() == 0:
            return partial_counts, terms
        split_offset = (
            F.when(term == F.col("greatest"), 1)
            .when(term > F.col("least"), 2)
            .otherwise(0)
        )
        with_collisions = partial_counts.join(
            materialize_step(collisions), _TERM_KEYS, "left"
        )
        partial_counts = with_collisions.withColumn(
            "split", F.col("split") + split_offset
        ).drop("least", "greatest")


def _share(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Return the smoothed, scaled probability, or null if the vocabulary is empty.

    Uses decimal arithmetic because the product overflows 64 bits on a large corpus.
    """
    denominator = f"nullif({total_expr} + {smoothing} * n_terms, 0)"
    return F.expr(
        f"1 + cast({count_expr} + {smoothing} AS decimal(19)) * {PROBABILITY_SCALE} div {denominator}"
    )


def _groups(
    docs: DataFrame,
    counts: DataFrame,
    terms: DataFrame,
    smoothing: int,
    sources_per_tile: int,
) -> DataFrame:
    """Return one row per language and source, with its term totals, ``unseen`` term probability and tiling columns."""
    source_totals = counts.groupBy(*_GROUP_KEYS).agg(F.sum("n").alias("total"))
    lang_totals = terms.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("n_in_lang").alias("total_in_lang")
    )
    groups = (
        docs.select(*_GROUP_KEYS)
        .distinct()
        .join(source_totals, _GROUP_KEYS, "left")
        .join(lang_totals, "lang", "left")
        .fillna(0)
    )
    lang_window = Window.partitionBy("lang")
    source_index = F.row_number().over(lang_window.orderBy("source")) - 1
    return groups.withColumns(
        {
            "unseen": F.coalesce(_share("0", "total", smoothing), F.lit(0)),
            "place": source_index,
            "block": F.floor(source_index / sources_per_tile),
            "n_blocks": F.ceil(F.count("*").over(lang_window) / sources_per_tile),
            "n_lanes": F.floor(F.col("n_terms") / _TERMS_PER_TILE) + 1,
        }
    )


def _compute_pairwise_distances(term_probs: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the L1 distance (``value``) from each source to every other source (``item``) of its language.

    A tile covers two blocks of sources and one hash bucket (``lane``) of terms. It sums each pair's
    differences relative to the baseline for a term unseen by both, so only nonzero counts are shuffled.
    """

    def replicate_to_tiles(df: DataFrame, lane: Column, *columns: str) -> DataFrame:
        df = df.withColumn("lane", lane).withColumn(
            "other", F.expr("explode(sequence(0, n_blocks - 1))")
        )
        block_pair = F.least("block", "other").alias("low"), F.greatest(
            "block", "other"
        ).alias("high")
        return df.select("lang", "lane", *block_pair, "place", *columns)

    def compute_tile_distances(sources: Group, observed: Group) -> Iterator[Columns]:
        unseen_probs = sources["unseen"]
        names = sources["source"]
        _, digest_index = np.unique(observed["digest"], return_inverse=True)
        terms, term_index = np.unique(
            observed["split"].astype(np.int64) * len(observed) + digest_index,
            return_inverse=True,
        )
        probs = np.repeat(unseen_probs[:, None], len(terms), axis=1)
        probs[np.searchsorted(sources["place"], observed["place"]), term_index] = (
            observed["share"]
        )
        n_unseen = sources.first("n_terms") * (sources.first("lane") == 0) - len(terms)
        high_block_start = np.searchsorted(sources["block"], sources.first("high"))
        for i in np.flatnonzero(sources["block"] == sources["low"]):
            others = slice(max(i + 1, high_block_start), None)
            distances = abs(probs[others] - probs[i]).sum(axis=1) + n_unseen * abs(
                unseen_probs[others] - unseen_probs[i]
            )
            yield {"one": names[i : i + 1], "other": names[others], "value": distances}

    all_lanes = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    tiled_sources = replicate_to_tiles(
        groups, all_lanes, "source", "block", "unseen", "n_terms"
    )
    tiled_probs = replicate_to_tiles(
        term_probs, F.pmod("digest", "n_lanes"), "digest", "split", "share"
    )
    tile_keys = ["lang", "lane", "low", "high"]
    schema = "one string, other string, value bigint"
    pair_distances = apply_per_cogroup(
        tiled_sources, tiled_probs, tile_keys, "place", compute_tile_distances, schema
    )
    pair_distances = pair_distances.groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value")
    )
    symmetric_pairs_expr = "inline(array(struct(one AS source, other AS item), struct(other AS source, one AS item)))"
    return pair_distances.selectExpr("lang", symmetric_pairs_expr, "value")


def _select_top_terms(
    term_probs: DataFrame, terms: DataFrame, top_terms: int
) -> DataFrame:
    """Select each source's top terms by ``value``, including ties at the cutoff, and join their text as ``item``."""
    overrepresented = term_probs.where(F.col("value") > 0).select(
        *_TERM_KEYS, "source", "value"
    )
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"))
    )
    top_ranked = overrepresented.withColumn("place", rank).where(
        F.col("place") <= top_terms
    )
    cutoffs = materialize_step(
        top_ranked.groupBy(*_GROUP_KEYS).agg(F.min("value").alias("bar"))
    )
    candidates = materialize_step(
        overrepresented.join(cutoffs, _GROUP_KEYS).where(F.col("value") >= F.col("bar"))
    )
    return candidates.join(
        terms.select(*_TERM_KEYS, F.col("least").cast("string").alias("item")),
        _TERM_KEYS,
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
