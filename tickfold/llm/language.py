"""Language identification from averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Subwords are character n-grams of length one to four within lowercased words, including word
boundaries, hashed into buckets. Scores are calibrated on documents held out from training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.llm.sampling import uniform
from tickfold.llm.text import TextBatch, map_texts
from tickfold.llm.training import train_on_shards
from tickfold.runtime import create_local_df, materialize_step, spread

UNDETERMINED = "und"
_BUCKET_BITS = 15
_MAX_SUBWORD_LENGTH = 4
_CHARACTERS_PER_BATCH = 2**18
# 2**32 divided by the golden ratio, adjusted to be odd.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lengths, in words, of the excerpts that augment each sampled document for training and calibration.
_EXCERPT_WORDS = (1, 2, 4, 12)
# Confidence is assumed to grow with a text's subword count, up to this cap.
_SUBWORD_COUNT_CAP = 512
_CHARACTERS_PER_SHARD = 4 * 2**20

SubwordBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. Logits are scaled by ``sharpness * n_subwords ** growth`` before the softmax."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_score: float = 0.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, predicted language ``lang_pred``, probability ``score`` and ``accepted`` flag.

        A prediction is rejected if its score is below the calibrated ``least_score``. Texts that are null or
        contain no letters are rejected with 'und' and score 0, as are all texts if the model has no languages.
        Ties go to the first language in code point order. Rows are classified independently by text alone,
        regardless of id. Texts are never truncated, other columns are ignored, and empty input gives empty output.
        """
        lang_codes = np.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: TextBatch) -> dict:
            logits, sizes = self.logits(map(subword_bag, _decode_texts(texts)))
            predicted = np.full(len(texts), -1)
            score = np.zeros(len(texts))
            if self.languages:
                has_subwords = sizes > 0
                probs = _softmax(
                    logits[has_subwords]
                    * _logit_scale(sizes[has_subwords], self.sharpness, self.growth)
                )
                predicted[has_subwords], score[has_subwords] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            return {
                "lang_pred": lang_codes[predicted],
                "score": score,
                "accepted": (predicted >= 0) & (score >= self.least_score),
            }

        schema = "lang_pred string, score double, accepted boolean"
        return map_texts(spread(docs.select("doc_id", "text")), predict_batch, schema)

    def logits(self, bags: Iterator[SubwordBag]) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count for each bag."""
        sums = [
            (counts @ self.embeddings.take(buckets, axis=0), counts.sum())
            for buckets, counts in bags
        ]
        sizes = np.array([size for _, size in sums], np.float64)
        totals = np.array([total for total, _ in sums], np.float64).reshape(
            len(sums), self.embeddings.shape[1]
        )
        return totals / np.maximum(sizes, 1)[:, None] @ self.output, sizes


def train_language_identifier(
    labelled: DataFrame,
    *,
    documents_per_language: int = 2000,
    calibration_documents: int = 2000,
    precision: float = 0.99,
    dimensions: int = 16,
    epochs: int = 3,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a classifier on ``doc_id``, ``text`` and ``lang``, skipping rows with no language or no letters.

    The model is fitted on a seeded sample of about ``documents_per_language`` full documents per language.
    A tenth of the sample, capped at about ``calibration_documents``, is held out to calibrate the scores
    and find the lowest threshold at which accepted predictions reach the target ``precision``.
    """
    valid_docs = labelled.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(valid_docs.groupBy("lang").count().collect())
    languages = tuple(sorted(lang_counts))
    lang_lookup = [
        (lang, label, lang_counts[lang]) for label, lang in enumerate(languages)
    ]
    sample = valid_docs.join(
        F.broadcast(
            create_local_df(
                valid_docs.sparkSession, lang_lookup, "lang string, label int, n bigint"
            )
        ),
        "lang",
    )
    sample = sample.where(
        uniform(seed, "doc_id", "text") * F.col("n") <= documents_per_language
    )
    n_sampled = sum(
        min(count, documents_per_language) for count in lang_counts.values()
    )
    # Split by text so duplicates land in the same split. Languages with few documents train on all of them.
    held_out = (
        uniform(seed, "text") < min(0.1, calibration_documents / max(n_sampled, 1))
    ) & (F.col("n") >= 20)
    row_hash = F.xxhash64("doc_id", "text", "label")
    sample = materialize_step(
        sample.select("text", "label", row_hash.alias("draw"), held_out.alias("aside"))
    )

    def train_shard(
        weights: list[np.ndarray], shard: pa.Table, epoch: int, rng: np.random.Generator
    ) -> float:
        embeddings, output = weights
        texts = _decode_texts(TextBatch.of(shard["text"].combine_chunks()))
        labels = shard["label"].to_pylist()
        examples = [
            (bag, label)
            for text, label in zip(texts, labels)
            for bag in _build_subword_bags(text, rng)
        ]
        for step, index in enumerate(rng.permutation(len(examples))):
            (buckets, counts), label = examples[index]
            lr = learning_rate * (1 - (epoch + step / len(examples)) / epochs)
            freqs = counts / counts.sum()
            vectors = embeddings.take(buckets, axis=0)
            hidden = freqs @ vectors
            error = _softmax(hidden @ output)
            error[label] -= 1
            # Divide by the squared norm of freqs so the mean embedding moves equally far for long and short texts.
            embeddings[buckets] = vectors - np.outer(
                lr / (freqs @ freqs) * freqs, output @ error
            )
            output -= np.outer(
                lr / (dimensions + hidden @ hidden) / dimensions * hidden, error
            )
        return len(examples)

    train_docs = sample.where(~F.col("aside"))
    n_chars = train_docs.agg(F.sum(F.length("text"))).first()[0] or 0
    initial_output = np.random.default_rng(seed).normal(
        0, dimensions**-0.5, (dimensions, len(languages))
    )
    weights = [
        np.zeros((2**_BUCKET_BITS, dimensions), np.float32),
        initial_output.astype(np.float32),
    ]
    n_shards = max(math.ceil(n_chars / _CHARACTERS_PER_SHARD), 2)
    weights = train_on_shards(
        train_docs, weights, train_shard, n_shards=n_shards, epochs=epochs, seed=seed
    )
    return _calibrate(
        LanguageIdentifier(languages, *weights), sample.where("aside"), precision, seed
    )


def subword_bag(text: str) -> SubwordBag:
    """Return the distinct subword hash buckets of the full text and their counts."""
    padded = f" {text.lower()}" + " " * _MAX_SUBWORD_LENGTH
    counts = np.zeros(2**_BUCKET_BITS + 1, np.int64)
    for start in range(0, len(padded) - _MAX_SUBWORD_LENGTH, _CHARACTERS_PER_BATCH):
        chunk = padded[
            start : start + _CHARACTERS_PER_BATCH + _MAX_SUBWORD_LENGTH
        ].encode("utf-32-le")
        is_letter = np.strings.isalpha(np.frombuffer(chunk, "<U1"))
        codes = np.frombuffer(chunk, "<u4") * is_letter + 1
        n = len(is_letter) - _MAX_SUBWORD_LENGTH
        first = is_letter[:n]
        second = is_letter[1 : n + 1]
        third = is_letter[2 : n + 2]
        hashes, buckets = np.zeros(n, np.uint32), []
        for offset, within_word in enumerate(
            (first, first | second, second, second & third)
        ):
            hashes = (
                hashes ^ (hashes >> 16) ^ codes[offset : offset + n]
            ) * _HASH_MULTIPLIER
            buckets.append(((hashes >> (32 - _BUCKET_BITS)) + 1) * within_word)
        counts += np.bincount(np.concatenate(buckets), minlength=len(counts))
    bucket_ids = np.flatnonzero(counts[1:] > 0)
    return bucket_ids, counts[bucket_ids + 1].astype(np.float32)


def _decode_texts(texts: TextBatch) -> Iterator[str]:
    return (text.decode(errors="replace") for text in texts.to_arrow().to_pylist())


def _build_subword_bags(text: str, rng: np.random.Generator) -> list[SubwordBag]:
    """Return the non-empty subword bags for a text and several short random excerpts of it."""
    words = text.split()
    starts = rng.integers(max(len(words), 1), size=len(_EXCERPT_WORDS))
    excerpts = (
        " ".join(words[start : start + size])
        for start, size in zip(starts, _EXCERPT_WORDS)
    )
    return [bag for bag in map(subword_bag, (text, *excerpts)) if len(bag[0])]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _logit_scale(sizes: np.ndarray, sharpness: float, growth: float) -> np.ndarray:
    return sharpness * np.minimum(sizes, _SUBWORD_COUNT_CAP)[:, None] ** growth


def _calibrate(
    model: LanguageIdentifier, held_out_docs: DataFrame, precision: float, seed: int
) -> LanguageIdentifier:
    """Return the model with its logit scaling and rejection threshold fitted on held-out examples."""

    def compute_logits(texts: TextBatch) -> dict:
        results = [
            model.logits(
                _build_subword_bags(text, np.random.default_rng([seed, len(text)]))
            )
            for text in _decode_texts(texts)
        ]
        return {
            "logits": [logits.ravel() for logits, _ in results],
            "sizes": [sizes for _, sizes in results],
        }

    scored = map_texts(
        held_out_docs,
        compute_logits,
        "logits array<double>, sizes array<double>",
        keep=("draw", "label"),
    )
    table = scored.toArrow().sort_by("draw")
    logits, sizes = (
        table[name].combine_chunks().flatten().to_numpy()
        for name in ("logits", "sizes")
    )
    if not len(sizes):
        return model
    logits = logits.reshape(len(sizes), -1)
    labels = (
        table["label"]
        .take(table["sizes"].combine_chunks().value_parent_indices())
        .to_numpy()
    )

    def log_loss(scaling: tuple[float, float]) -> float:
        return -np.log(
            _softmax(logits * _logit_scale(sizes, *scaling))[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).sum()

    sharpness, growth = min(
        ((2 ** (a / 2), b / 8) for a in range(-12, 3) for b in range(7)), key=log_loss
    )
    probs = _softmax(logits * _logit_scale(sizes, sharpness, growth))
    order = np.argsort(-probs.max(axis=1), kind="stable")
    precision_at_k = np.cumsum(
        probs.argmax(axis=1)[order] == labels[order]
    ) / np.arange(1, len(order) + 1)
    threshold = probs.max(axis=1)[order][precision_at_k >= precision].min(initial=1.0)
    return replace(
        model, sharpness=sharpness, growth=growth, least_score=float(threshold)
    )
