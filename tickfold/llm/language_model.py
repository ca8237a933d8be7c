"""Text scoring with a log-bilinear trigram model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

Tokens are ASCII-lowercased words, plus one end-of-text token per text. The network predicts a symbol:
end-of-text, one of the most frequent words, or a class of all other words with the same suffix hash.
Within a class, a word's probability is proportional to its exact training count plus one, and each
class reserves one pseudocount for unseen words. The vocabulary table therefore grows with the corpus,
while the network's size is set by its hyperparameters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.kernels.hashing import scramble
from tickfold.llm import log_bilinear
from tickfold.llm.log_bilinear import END
from tickfold.llm.text import (
    WHITE_SPACE,
    TextBatch,
    map_texts,
    lengths_to_offsets,
    sum_segments,
)
from tickfold.llm.training import train_on_shards
from tickfold.runtime import WorkerSingleton, materialize_step, spread

_SUFFIX_BYTES = 3
_MAX_COMMON_WORD_LENGTH = 32
_MIN_SHARDS = 4


@dataclass(frozen=True)
class Vocabulary:
    """The bounded subset of training counts held in task memory: the most frequent words and per-symbol totals."""

    n_classes: int
    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    shares: np.ndarray
    endings: np.ndarray
    n_tokens: int
    n_distinct: int

    @cached_property
    def grouped(self) -> log_bilinear.SymbolTable:
        """The grouped symbol table used by the network."""
        return log_bilinear.SymbolTable.grouped(self.shares, self.endings)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words outside the in-memory vocabulary."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        symbols = _assign_suffix_classes(words, self.n_classes)
        counts = np.zeros(len(words), np.int64)
        is_common = indices >= 0
        symbols[is_common], counts[is_common] = (
            self.symbols[indices[is_common]],
            self.counts[indices[is_common]],
        )
        return symbols, counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its vocabulary, and the materialized count ``n`` of every training ``word``."""

    vocabulary: Vocabulary
    weights: list[np.ndarray]
    word_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the full text: ``base_score`` under a unigram model with add-one
        smoothing, and ``score`` under the trained model. Counts for words outside the in-memory vocabulary
        come from a join. A null or empty text has only the end-of-text token, and texts are never truncated.
        Each input row produces one output row regardless of id, so empty input gives empty output. Other
        columns are ignored, whatever their names.
        """
        vocabulary = self.vocabulary
        network = WorkerSingleton(
            docs.sparkSession,
            log_bilinear.NormalisedModel,
            self.weights,
            vocabulary.grouped,
        )

        def score_batch(texts: TextBatch) -> dict:
            tokens, bounds = _tokens(texts)
            symbols, counts = vocabulary.look_up(tokens.dictionary)
            indices = tokens.indices.to_numpy()
            symbols = symbols[indices]
            is_rare = (counts == 0)[indices]
            log_prob_per_count = (
                network.value.log10_chances(symbols)
                - np.log10(vocabulary.shares)[symbols]
            )
            rare_words = tokens.dictionary.cast(pa.binary()).take(indices[is_rare])
            return {
                "n_tokens": np.diff(bounds),
                "log_shares": sum_segments(np.log10(counts + 1.0)[indices], bounds),
                "log_per_share": sum_segments(log_prob_per_count, bounds),
                "rare": pa.ListArray.from_arrays(
                    lengths_to_offsets(sum_segments(is_rare, bounds)).astype(np.int32),
                    rare_words,
                ),
            }

        schema = "n_tokens bigint, log_shares double, log_per_share double, rare array<binary>"
        scored = map_texts(spread(docs.select("doc_id", "text")), score_batch, schema)
        scored = materialize_step(
            scored.withColumns(
                {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
            )
        )
        rare_counts = scored.select("row", F.explode("rare").alias("word")).join(
            self.word_counts, "word"
        )
        rare_counts = rare_counts.groupBy("row").agg(
            F.count("*").alias("n_found"), F.sum(F.log10(F.col("n") + 1)).alias("more")
        )
        n_tokens = F.col("n_tokens")
        log_counts = F.col("log_shares") + F.coalesce("more", F.lit(0.0))
        return scored.join(rare_counts, "row", "left").select(
            "doc_id",
            n_tokens,
            (n_tokens - F.col("n_rare") + F.coalesce("n_found", F.lit(0))).alias(
                "n_known"
            ),
            F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - n_tokens * math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
            ).alias("base_score"),
            (log_counts + F.col("log_per_share")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    *,
    n_words: int = 2**15,
    n_classes: int = 512,
    dimensions: int = 24,
    epochs: int = 2,
    words_in_memory: int = 2**17,
    tokens_per_shard: int = 2**23,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train on them for ``epochs`` passes.

    The ``n_words`` most frequent words get their own symbols, and the rest share ``n_classes`` suffix classes.
    Tasks hold counts for at most ``words_in_memory`` words, which bounds memory without affecting the counts.
    Duplicate rows are counted each time. Empty input gives a model with an empty vocabulary.
    """
    docs = spread(docs.select("doc_id", "text"))

    def count_words(texts: TextBatch) -> dict:
        tokens, _ = _tokens(texts)
        words = tokens.dictionary
        return {
            "word": words,
            "symbol": _assign_suffix_classes(words, n_classes),
            "n": np.bincount(tokens.indices.to_numpy()),
        }

    partial_counts = map_texts(
        docs, count_words, "word binary, symbol bigint, n bigint", keep=()
    )
    word_counts = materialize_step(
        partial_counts.groupBy("word", "symbol").agg(F.sum("n").alias("n"))
    )
    vocabulary = _build_vocabulary(word_counts, n_words, n_classes, words_in_memory)

    def encode_symbols(texts: TextBatch) -> dict:
        tokens, bounds = _tokens(texts)
        symbols = vocabulary.look_up(tokens.dictionary)[0].astype(np.uint16)[
            tokens.indices.to_numpy()
        ]
        return {"symbols": TextBatch(symbols.tobytes(), 2 * bounds).to_arrow()}

    def train_shard(
        weights: list[np.ndarray], shard: pa.Table, epoch: int, rng: np.random.Generator
    ) -> float:
        symbols = np.frombuffer(
            TextBatch.of(shard["symbols"].combine_chunks()).data, np.uint16
        )
        progress = (epoch / epochs, (epoch + 1) / epochs)
        log_bilinear.descend(weights, vocabulary.grouped, symbols, progress, rng)
        return len(symbols)

    examples = map_texts(
        docs.withColumn("draw", F.xxhash64("doc_id", "text")),
        encode_symbols,
        "symbols binary",
        keep=("draw",),
    )
    weights = log_bilinear.initial_weights(vocabulary.grouped, dimensions, seed)
    n_shards = max(math.ceil(vocabulary.n_tokens / tokens_per_shard), _MIN_SHARDS)
    weights = train_on_shards(
        examples,
        weights,
        train_shard,
        n_shards=n_shards,
        epochs=epochs,
        seed=seed,
        bulky=True,
    )
    return LanguageModel(vocabulary, weights, word_counts.select("word", "n"))


def _tokens(texts: TextBatch) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded tokens and each text's token offsets. An empty token marks the end of each text."""
    words = texts.lowered().tokens()
    offsets = lengths_to_offsets(np.insert(words.lengths, words.bounds[1:], 0))
    tokens = TextBatch(words.data.translate(None, WHITE_SPACE), offsets).to_arrow()
    return tokens.dictionary_encode(), words.bounds + np.arange(len(words.bounds))


def _assign_suffix_classes(words: pa.Array, n_classes: int) -> np.ndarray:
    """Hash each word's suffix to a symbol from 1 to ``n_classes``. Empty tokens map to ``END``."""
    words = TextBatch.of(words)
    lengths = np.diff(words.offsets)
    last_bytes = np.ndarray(
        len(words.data) + 1, "<u8", bytes(8) + words.data, strides=(1,)
    )[words.offsets[1:]]
    suffixes = last_bytes >> (64 - 8 * np.clip(lengths, 1, _SUFFIX_BYTES)).astype(
        np.uint64
    )
    return np.where(
        lengths > 0,
        1 + (scramble(suffixes) % np.uint64(n_classes)).astype(np.int64),
        END,
    )


def _build_vocabulary(
    word_counts: DataFrame, n_words: int, n_classes: int, words_in_memory: int
) -> Vocabulary:
    if n_words + n_classes >= 2**16:
        raise ValueError("there must be fewer than 65,536 symbols")
    totals = word_counts.groupBy("symbol").agg(F.sum("n"), F.count("*")).collect()
    short_words = word_counts.where(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
    # Safe to collect: N tokens produce fewer than sqrt(2N) distinct count values.
    count_histogram = sorted(short_words.groupBy("n").count().collect(), reverse=True)
    fits_in_memory = np.cumsum([size for _, size in count_histogram]) <= words_in_memory
    count_cutoff = max(
        (n for (n, _), fits in zip(count_histogram, fits_in_memory) if not fits),
        default=0,
    )
    common = (
        short_words.where(F.col("n") > count_cutoff)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    counts = common["n"].to_numpy()
    symbols = common["symbol"].to_numpy().copy()

    top_indices = np.flatnonzero(symbols != END)[:n_words]
    smoothed_counts = np.ones(1 + n_classes + len(top_indices))
    for symbol, n_tokens, n_distinct in totals:
        smoothed_counts[symbol] = n_tokens + n_distinct + (symbol != END)
    np.subtract.at(smoothed_counts, symbols[top_indices], counts[top_indices] + 1)
    suffix_classes = np.append(np.arange(1 + n_classes), symbols[top_indices])
    symbols[top_indices] = 1 + n_classes + np.arange(len(top_indices))
    smoothed_counts[symbols[top_indices]] = counts[top_indices] + 1
    words = common["word"].combine_chunks().cast(pa.large_binary())
    n_tokens, n_distinct = (sum(row[index] for row in totals) for index in (1, 2))
    return Vocabulary(
        n_classes,
        words,
        counts,
        symbols,
        smoothed_counts,
        suffix_classes,
        n_tokens,
        n_distinct,
    )
