"""Tests that importance resampling keeps documents similar to the target corpus and selects exactly the top k."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import index_by_id, generate_text, table
from tickfold.llm.quality import drop_low_quality, kth_largest, resample_by_importance
from tickfold.llm.sampling import uniform

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTORS = [
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:12] for _ in range(10)),
]
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 20 + doc_id)) for doc_id in range(300)] + [
    (300, generate_text(300, 40_000))
]
JUNK_DOCS = [
    (doc_id, TEXT_CORRUPTORS[doc_id % 3](generate_text(doc_id).split()))
    for doc_id in range(1000, 1090)
]


@pytest.fixture(scope="module")
def target(spark):
    return table(spark, CLEAN_DOCS[:300:3])


def test_keeps_unseen_clean_documents_and_drops_junk(spark, target):
    docs = table(
        spark,
        CLEAN_DOCS + JUNK_DOCS + [(-1, None), (-2, " "), (None, generate_text(1))],
        clashing="kept log_weight n",
    )
    filtered = drop_low_quality(docs, target, k=len(CLEAN_DOCS))
    assert filtered.columns == docs.columns
    assert set(index_by_id(filtered)) == {doc_id for doc_id, _ in CLEAN_DOCS}


def test_selects_exactly_top_k_keys_regardless_of_partitioning(spark, target):
    docs = table(spark, CLEAN_DOCS + JUNK_DOCS)
    rows = sorted(
        resample_by_importance(docs, target, k=77).collect(),
        key=lambda row: -row.sample_key,
    )
    assert [row.kept for row in rows] == [True] * 77 + [False] * (len(rows) - 77)
    assert sorted(
        resample_by_importance(docs.repartition(11), target, k=77).collect()
    ) == sorted(rows)


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    docs = table(
        spark, [(doc_id, "red" if doc_id % 2 else "blue") for doc_id in range(20_000)]
    )
    target = table(spark, [(0, "red")] * 750 + [(0, "blue")] * 250)
    rows = (
        resample_by_importance(docs, target, k=800, example_ngrams=1, smoothing=1e-9)
        .where("kept")
        .collect()
    )
    assert {round(math.exp(row.log_weight), 6) for row in rows} == {
        0.75 / 0.5,
        0.25 / 0.5,
    }
    assert sum(row.doc_id % 2 for row in rows) / 800 == pytest.approx(0.75, abs=0.05)


def ngrams(text):
    tokens = re.findall(r"[a-z]+|[^a-z\s]+", text)
    tokens = [
        "<repeat>" if token in tokens[max(i - 2, 0) : i] else token
        for i, token in enumerate(tokens)
    ]
    return [*tokens, *zip(["<start>", *tokens], tokens)]


def test_defaults_match_python_reference_and_gumbel_noise_affects_selection(spark):
    rng = np.random.default_rng(0)
    words = "red green blue grey pink , !? .".split()
    texts = {doc_id: " ".join(rng.choice(words, 1 + doc_id)) for doc_id in range(400)}
    target_rows = [
        (doc_id, f"{text} red green")
        for doc_id, text in texts.items()
        if doc_id % 4 == 0
    ]
    raw_counts, target_counts = (
        Counter(ngram for _, text in rows for ngram in ngrams(text))
        for rows in (texts.items(), target_rows)
    )
    log_ratios = {
        ngram: math.log(
            (target_counts[ngram] + 4)
            / (n * target_counts.total() / raw_counts.total() + 4)
        )
        for ngram, n in raw_counts.items()
    }
    log_weights = {
        doc_id: 256 * np.mean([log_ratios[ngram] for ngram in ngrams(text)])
        for doc_id, text in texts.items()
    }
    docs = table(spark, texts.items())
    uniform_samples = docs.select("doc_id", uniform(0, "doc_id")).collect()
    sample_keys = {
        doc_id: log_weights[doc_id] - math.log(-math.log(value))
        for doc_id, value in uniform_samples
    }

    rows_by_id = index_by_id(
        resample_by_importance(docs, table(spark, target_rows), share=0.25)
    )
    assert {
        doc_id: row.log_weight for doc_id, row in rows_by_id.items()
    } == pytest.approx(log_weights)
    selected_ids = {doc_id for doc_id, row in rows_by_id.items() if row.kept}
    assert (
        selected_ids
        == set(sorted(sample_keys, key=sample_keys.get)[-100:])
        != set(sorted(log_weights, key=log_weights.get)[-100:])
    )


def test_keeps_all_rows_tied_at_cutoff(spark, target):
    rows = (
        resample_by_importance(
            table(spark, [CLEAN_DOCS[9]] * 3 + JUNK_DOCS), target, k=2
        )
        .where("kept")
        .collect()
    )
    assert [row.doc_id for row in rows] == [9, 9, 9]


def test_handles_edge_case_rows_and_empty_target(spark):
    docs = table(spark, [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, "")])
    empty_df = table(spark, [])
    rows = resample_by_importance(docs, empty_df, share=1.0).collect()
    actual = sorted((row.doc_id or 0, row.log_weight, row.kept) for row in rows)
    assert actual == [
        (0, 0.0, True),
        (1, 0.0, True),
        (1, 0.0, True),
        (2, None, False),
        (3, None, False),
    ]
    assert resample_by_importance(empty_df, docs, share=1.0).collect() == []


def test_kth_largest_is_exact_with_ties(spark):
    values = np.concatenate(
        [np.random.default_rng(0).normal(size=20_000), np.zeros(10_000)]
    )
    df = (
        table(spark, [(value,) for value in [*values.tolist(), None]], "x double")
        .withColumn("y", F.lit(1))
        .cache()
    )
    for k in (1, 4321, 15_000, 30_000):
        assert kth_largest(df, "x", k) == np.sort(values)[-k]
    assert (kth_largest(df, "x", 0), kth_largest(df, "x", 30_001)) == (
        math.inf,
        -math.inf,
    )
