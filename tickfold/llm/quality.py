"""Quality selection by importance resampling (Xie et al., 2023).

Two hashed bag-of-n-gram models are fitted, one on trusted target text and one on the whole raw corpus.
Their likelihood ratio gives each document an importance weight. Adding Gumbel noise to the log weights
and taking the top k samples k documents in proportion to their weights, without replacement.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.kernels.hashing import scramble
from tickfold.llm.sampling import uniform
from tickfold.llm.tables import filter_documents
from tickfold.llm.text import (
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    TextBatch,
    map_texts,
    sum_segments,
)
from tickfold.runtime import run_concurrently, materialize_step, spread

# A token is a run of alphanumeric characters or a run of punctuation. Case is preserved.
_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_START, _REPEAT = np.uint64(1), np.uint64(2)
_QUANTILE_ERROR = 1e-4


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    *,
    k: int | None = None,
    share: float | None = None,
    example_ngrams: int = 256,
    n_buckets: int = 2**14,
    smoothing: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_ngrams``, ``log_weight``, a Gumbel-perturbed ``sample_key`` and a ``kept`` flag per row.

    ``target`` holds ``text`` from the target distribution. The log weight is the document's mean n-gram log
    ratio times ``example_ngrams``, which avoids length bias. The sample size is either ``k`` documents or a
    fraction (``share``) of those that have a weight. ``smoothing`` is a pseudocount added to each bucket, on
    the scale of the target counts.

    Texts without tokens have a null weight and are never kept. An empty target gives all other texts equal
    weight. Noise is keyed on the id, including null, so duplicate rows tie, and all rows tied at the cutoff
    are kept. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    if (k is None) == (share is None) or not 0 <= (share or 0) <= 1:
        raise ValueError("give either k or a share between 0 and 1")
    docs = spread(docs.select("doc_id", "text"))
    raw_freq, target_freq = run_concurrently(
        docs.sparkSession, lambda df: _bucket_counts(df, n_buckets), (docs, target)
    )
    expected_freq = raw_freq * (target_freq.sum() / max(raw_freq.sum(), 1))
    log_ratios = np.log((target_freq + smoothing) / (expected_freq + smoothing))

    def score_batch(texts: TextBatch) -> dict:
        unigrams, bigrams, bounds = _hash_ngrams_to_buckets(texts, n_buckets)
        total = sum_segments(log_ratios[unigrams] + log_ratios[bigrams], bounds)
        return {"n_ngrams": 2 * np.diff(bounds), "log_ratio": total}

    log_weight = F.try_divide("log_ratio", "n_ngrams") * example_ngrams
    gumbel = -F.log(-F.log(uniform(seed, "doc_id")))
    scored = map_texts(docs, score_batch, "n_ngrams bigint, log_ratio double")
    keyed = materialize_step(
        scored.select(
            "doc_id",
            "n_ngrams",
            log_weight.alias("log_weight"),
            (log_weight + gumbel).alias("sample_key"),
        )
    )
    if k is None:
        k = math.ceil(share * keyed.where(F.col("n_ngrams") > 0).count())
    cutoff = kth_largest(keyed, "sample_key", k)
    return keyed.withColumn(
        "kept", F.coalesce(F.col("sample_key") >= cutoff, F.lit(False))
    )


def drop_low_quality(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the rows selected by :func:`resample_by_importance`, with all columns. Rows with a null id are dropped."""
    return filter_documents(
        docs, lambda df: resample_by_importance(df, target, **options)
    )


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact ``k``-th largest non-null value, ``inf`` if ``k`` is 0, or ``-inf`` if there are too few.

    No sort or shuffle is needed. Each pass bounds the value with approximate quantiles and continues with
    the values strictly between the bounds, about a thousandth of those in the previous pass.
    """
    if k <= 0:
        return math.inf
    value = F.col(column)
    df = df.select(column).where(value.isNotNull())
    n_rows = df.count()
    while k <= n_rows:
        prob = 1 - (k - 0.5) / n_rows
        margin = 2 * _QUANTILE_ERROR + 1 / n_rows
        low, high = df.approxQuantile(
            column, [max(prob - margin, 0.0), min(prob + margin, 1.0)], _QUANTILE_ERROR
        )
        n_ge_high, n_gt_low = df.agg(
            F.count_if(value >= high), F.count_if(value > low)
        ).first()
        if not n_ge_high < k <= n_gt_low:
            return high if k <= n_ge_high else low
        df = df.where((value > low) & (value < high))
        n_rows = n_gt_low - n_ge_high
        k = k - n_ge_high
    return -math.inf


def _hash_ngrams_to_buckets(
    texts: TextBatch, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets of the unigram and bigram ending at each token, and each text's token offsets.

    A token that repeats either of the previous two is replaced with a sentinel. This makes repetition a
    feature shared across documents, instead of a different rare bigram in each.
    """
    tokens = texts.tokens(_BYTE_CLASSES)
    hashes = tokens.hashes()
    text_starts = tokens.bounds[tokens.bounds < len(hashes)]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = _START
        return shifted

    prev_hashes = lag(hashes)
    symbols = np.where(
        (hashes == prev_hashes) | (hashes == lag(prev_hashes)), _REPEAT, hashes
    )
    pairs = scramble(lag(symbols) * GOLDEN_RATIO_64 + symbols)
    unigrams, bigrams = (
        ((ngrams >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
        for ngrams in (symbols, pairs)
    )
    return unigrams, bigrams, tokens.bounds


def _bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""

    def count_batch(texts: TextBatch) -> dict:
        unigrams, bigrams, _ = _hash_ngrams_to_buckets(texts, n_buckets)
        counts = np.bincount(unigrams, minlength=n_buckets) + np.bincount(
            bigrams, minlength=n_buckets
        )
        return {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_texts(docs, count_batch, "bucket bigint, n bigint", keep=())
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)
