"""Sampling-based frequent phrase mining per language (Toivonen, 1996), and collocation ranking.

Candidate phrases are mined from a sample at a lowered support threshold. Their negative border consists
of all other words, and all other phrases whose longest prefix and suffix are both candidates. One full
pass counts both sets. If nothing on the border is frequent, nothing beyond it can be. Otherwise, further
passes count the misses (frequent border phrases) and their extensions until there are no new misses.

Candidates are keyed by their text. The much larger border is keyed by 64-bit digests, where a hash
collision can only cause a false positive, which the next pass eliminates by counting on the text.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.kernels.hashing import scramble
from tickfold.llm.sampling import uniform
from tickfold.llm.sieve import BloomFilter
from tickfold.llm.text import GOLDEN_RATIO_64, TextBatch, map_slices
from tickfold.llm.vocabulary import Vocabulary, factorize
from tickfold.operators.grouped import Columns
from tickfold.runtime import materialize_step, spread, task_count

_LOG = logging.getLogger(__name__)

# Phrases never span punctuation or line breaks. Within a segment, spaces and tabs separate words.
_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_IS_SEGMENT_DELIMITER = bytes(byte in _SEGMENT_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(byte not in _SEGMENT_DELIMITERS + b" \t" for byte in range(256))


def collocations(
    docs: DataFrame,
    *,
    top: int = 2000,
    absorb_percent: int = 100,
    score_scale: int = 1000,
    **mining_options,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` by lift (co-occurrence relative to chance), with a 1-based ``rank``.

    Candidates are the multi-word results of :func:`find_frequent_phrases`, called with ``mining_options``.
    A ``phrase`` with count ``n_phrase`` is split into two parts with counts ``n_left`` and ``n_right``,
    out of ``n_total`` words in the language. Its ``score`` is the minimum over all splits of exactly
    ``floor(score_scale * n_phrase * n_total / (n_left * n_right))``, taking the first split on ties. A
    phrase is dropped if a longer candidate covers at least ``absorb_percent`` percent of its occurrences.
    Equal scores are ordered by descending count, then by the phrase's UTF-8 bytes. Edge cases are handled
    as in :func:`find_frequent_phrases`.
    """
    return rank_collocations(
        find_frequent_phrases(docs, **mining_options), top, absorb_percent, score_scale
    )


def find_frequent_phrases(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    sample_share: float = 0.1,
    lowering: float = 0.5,
    growth: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Find each ``phrase`` of up to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    ``n_words`` is the phrase length and ``n`` its exact count, including overlaps. Words are lowercased
    (ASCII only) and joined by single spaces. The empty phrase holds the language's total word count.

    Candidates come from a ``sample_share`` fraction of the documents, mined at a threshold of
    ``lowering * sample_share * min_count``. Each expansion pass moves the border ``growth`` words beyond
    the misses. These settings affect the number and cost of the passes, but never the result.

    A null language is treated as 'und' and null text as empty. All rows are counted, including duplicates
    and rows with a null id, and texts are never truncated. Extra columns are ignored regardless of name,
    and empty input gives empty output.
    """
    if min(min_count, max_words, growth) < 1 or not 0 <= sample_share <= 1:
        raise ValueError(
            "counts and lengths must be at least 1, and the sample's share must lie in [0, 1]"
        )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    sample = materialize_step(
        docs.where(uniform(seed, "doc_id") < sample_share).select(lang, "text")
    )
    candidates = _generate_candidates(
        spread(sample),
        max(math.ceil(lowering * sample_share * min_count), 1),
        max_words,
    )

    texts = spread(docs.select(lang, "text"))
    current_pass = _CountingPass(candidates, None, 0, 1)
    results = []
    while True:
        counts = (
            current_pass.counts(texts, max_words)
            .groupBy("digest", "lang", "phrase")
            .agg(F.sum("n").alias("n"))
        )
        results.append(materialize_step(counts.where(F.col("n") >= min_count)))
        frequent = reduce(DataFrame.union, results)
        misses = BloomFilter(results[-1].where(F.col("phrase").isNull()))
        _LOG.info(
            "pass %d: %d phrases of the border are frequent",
            len(results),
            misses.n_digests,
        )
        if not misses.n_digests:
            break
        current_pass = _CountingPass(
            misses,
            BloomFilter(frequent),
            current_pass.shortest + current_pass.reach,
            growth,
        )

    phrase = F.col("phrase").cast("string")
    n_words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    phrase_counts = frequent.where(phrase.isNotNull()).select(
        "lang", phrase, n_words.alias("n_words"), "n"
    )
    return materialize_step(phrase_counts.distinct())


def rank_collocations(
    frequent: DataFrame, top: int, absorb_percent: int = 100, score_scale: int = 1000
) -> DataFrame:
    """Score and rank the output of :func:`find_frequent_phrases`, as described in :func:`collocations`."""
    splits = frequent.where(F.col("n_words") > 1).withColumn(
        "cut", F.expr("explode(sequence(1, n_words - 1))")
    )
    side_exprs = {
        "left": "substring_index(phrase, ' ', cut)",
        "right": "substring_index(phrase, ' ', cut - n_words)",
    }
    splits = splits.withColumns(
        {side: F.expr(part) for side, part in side_exprs.items()}
    )

    # A phrase subsumed by a longer one is also subsumed by a one-word extension, so only those need checking.
    subphrases = F.array(
        F.when(F.col("cut") == F.col("n_words") - 1, F.col("left")),
        F.expr("if(cut = 1, right, null)"),
    )
    extension_counts = splits.where(F.col("n_words") > 2).select(
        "lang", F.explode(F.array_compact(subphrases)).alias("phrase"), "n"
    )
    max_extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("n").alias("n_held")
    )

    for side in side_exprs:
        splits = splits.join(
            frequent.selectExpr("lang", f"phrase AS {side}", f"n AS n_{side}"),
            ["lang", side],
        )
    totals = materialize_step(
        frequent.where(F.col("n_words") == 0).selectExpr("lang", "n AS n_total")
    )
    score = F.expr(
        f"cast(n AS decimal(38)) * n_total * {score_scale} div (cast(n_left AS decimal(38)) * n_right)"
    )
    weakest_split = F.min(
        F.struct(score.alias("score"), "cut", "n_left", "n_right", "n_total")
    ).alias("weakest")
    scored = (
        splits.join(totals, "lang")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("n_phrase"), weakest_split)
    )
    is_subsumed = F.coalesce(
        100 * F.col("n_held") >= absorb_percent * F.col("n_phrase"), F.lit(False)
    )
    ranked = (
        scored.join(max_extension_counts, ["lang", "phrase"], "left")
        .where(~is_subsumed)
        .select("*", "weakest.*")
    )

    # Rank within salted buckets first, so that the single task for a language only sees each bucket's top phrases.
    salt = F.pmod(F.xxhash64("phrase"), F.lit(task_count(frequent.sparkSession)))
    for partition_keys in (["lang", salt], ["lang"]):
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            F.desc("score"), F.desc("n_phrase"), "phrase"
        )
        ranked = ranked.withColumn("rank", F.row_number().over(rank_window)).where(
            F.col("rank") <= top
        )
    metric_columns = "n_phrase", "n_left", "n_right", "n_total", "score"
    return ranked.select(
        "lang", F.col("rank").cast("bigint"), "phrase", *metric_columns
    )


class _PhraseOccurrences(NamedTuple):
    """Occurrences of phrases of one ``length`` in a slice, as token positions (``starts``) and ids (``number``).

    The other arrays have one entry per distinct phrase. ``head`` and ``tail`` are the ids of its prefix
    and suffix among the phrases that are one word shorter.
    """

    length: int
    starts: np.ndarray
    number: np.ndarray
    example: np.ndarray
    digest: np.ndarray
    head: np.ndarray | None = None
    tail: np.ndarray | None = None

    def counts(self) -> np.ndarray:
        return np.bincount(self.number, minlength=len(self.digest))


class _TokenizedSlice:
    """A slice of rows split into words, used to build progressively longer phrases."""

    def __init__(self, part: pa.RecordBatch):
        texts = TextBatch.of(part["text"]).lowered()
        self.langs = part["lang"]
        self.vocabulary = vocab = Vocabulary.of(texts, self.langs, _IS_WORD_BYTE)
        self.words = _PhraseOccurrences(
            1, np.arange(len(vocab.word)), vocab.word, vocab.example, vocab.digest
        )
        self._continues = np.ones(len(vocab.word) + 1, bool)
        self._continues[vocab.tokens.bounds] = False
        self._continues[
            np.searchsorted(
                vocab.tokens.starts, np.flatnonzero(texts.codes(_IS_SEGMENT_DELIMITER))
            )
        ] = False

    def longer(
        self, phrases: _PhraseOccurrences, extendable: np.ndarray
    ) -> _PhraseOccurrences:
        """Return the phrases one word longer whose prefix and suffix are both ``extendable``."""
        extendable_idx = np.flatnonzero(extendable[phrases.number])
        starts = phrases.starts[extendable_idx]
        phrase_ids = phrases.number[extendable_idx]
        adjacent_idx = np.flatnonzero(
            (np.diff(starts) == 1) & self._continues[starts[1:]]
        )
        starts = starts[adjacent_idx]
        prefix_ids = phrase_ids[adjacent_idx]
        suffix_ids = phrase_ids[adjacent_idx + 1]
        phrase_ids, example_idx = factorize(prefix_ids * len(extendable) + suffix_ids)
        head = prefix_ids[example_idx]
        tail = suffix_ids[example_idx]
        digest = scramble(phrases.digest[head] * GOLDEN_RATIO_64 + phrases.digest[tail])
        return _PhraseOccurrences(
            phrases.length + 1,
            starts,
            phrase_ids,
            starts[example_idx],
            digest,
            head,
            tail,
        )

    def spelt(self, phrases: _PhraseOccurrences, mask: np.ndarray) -> Columns:
        """Return the ``lang`` and ``phrase`` text columns for the phrases selected by ``mask``."""
        vocab = self.vocabulary
        starts = phrases.example[mask]
        word_columns = (
            vocab.spelling.take(vocab.word[starts + offset])
            for offset in range(phrases.length)
        )
        text = pc.binary_join_element_wise(
            *word_columns, pa.scalar(b" ", vocab.spelling.type)
        )
        return {"lang": self.langs.take(vocab.row[starts]), "phrase": text}


class _CountingPass(NamedTuple):
    """One pass that counts phrases containing one of the ``seeds`` and no subphrase known to be infrequent.

    Phrases that extend their seed by fewer than ``reach`` words are candidates, and the rest form the
    border. ``shortest`` is the minimum seed length in words. It is 0 in the first pass, where the empty
    phrase is a seed, so every word is counted. Later, ``known`` holds the frequent phrases found so far.
    """

    seeds: BloomFilter
    known: BloomFilter | None
    shortest: int
    reach: int

    def counts(self, texts: DataFrame, max_words: int) -> DataFrame:
        """Return the partial count ``n`` of each phrase per slice. Border rows have null ``lang`` and ``phrase``."""

        def count_slice(part: pa.RecordBatch) -> Iterator[Columns]:
            tokenized = _TokenizedSlice(part)
            phrases = tokenized.words
            seed_distance = np.float32(math.inf if self.shortest else 1)
            if not self.shortest:
                word_counts = np.diff(tokenized.vocabulary.tokens.bounds)
                yield {
                    "digest": 0 * word_counts,
                    "n": word_counts,
                    "lang": tokenized.langs,
                    "phrase": [b""] * len(word_counts),
                }
            while True:
                is_seed = self.seeds.passes(phrases.digest) & (
                    phrases.length >= self.shortest
                )
                seed_distance = np.where(is_seed, 0, seed_distance)
                is_candidate = seed_distance < self.reach
                digest = phrases.digest.view(np.int64)
                n = phrases.counts()
                is_border = ~is_candidate & (seed_distance < math.inf)
                yield {
                    "digest": digest[is_candidate],
                    "n": n[is_candidate],
                    **tokenized.spelt(phrases, is_candidate),
                }
                yield {"digest": digest[is_border], "n": n[is_border]}
                if phrases.length == max_words:
                    return
                phrases = tokenized.longer(
                    phrases,
                    (
                        is_candidate | self.known.passes(phrases.digest)
                        if self.known
                        else is_candidate
                    ),
                )
                seed_distance = (
                    np.minimum(seed_distance[phrases.head], seed_distance[phrases.tail])
                    + 1
                )

        return map_slices(
            texts, count_slice, "digest bigint, lang string, phrase binary, n bigint"
        )


def _generate_candidates(
    sample: DataFrame, min_support: int, max_words: int
) -> BloomFilter:
    """Build a Bloom filter of the phrases that occur at least ``min_support`` times in the sample.

    Words are counted first, followed by the phrases made up of frequent words.
    """

    def find_frequent_digests(word_filter: BloomFilter | None) -> DataFrame:
        def count_slice(part: pa.RecordBatch) -> Iterator[Columns]:
            tokenized = _TokenizedSlice(part)
            phrases = tokenized.words
            if word_filter is None:
                yield {"digest": phrases.digest.view(np.int64), "n": phrases.counts()}
                return
            extendable = word_filter.passes(phrases.digest)
            while phrases.length < max_words:
                phrases = tokenized.longer(phrases, extendable)
                extendable = np.ones(len(phrases.digest), bool)
                yield {"digest": phrases.digest.view(np.int64), "n": phrases.counts()}

        totals = (
            map_slices(sample, count_slice, "digest bigint, n bigint")
            .groupBy("digest")
            .agg(F.sum("n").alias("n"))
        )
        return materialize_step(
            totals.where(F.col("n") >= min_support).select("digest")
        )

    frequent_words = find_frequent_digests(None)
    return BloomFilter(
        frequent_words.union(find_frequent_digests(BloomFilter(frequent_words)))
    )
