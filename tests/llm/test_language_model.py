"""Tests that the language model has exact counts and normalized probabilities, and beats unigrams on unseen text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_id,
    generate_text,
    table,
    tokenize_words,
)
from tickfold.llm import log_bilinear
from tickfold.llm.language_model import train_language_model

LANGUAGES = list(SYLLABLES)
TRAINING_DOCS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "x" * 500,
            *(generate_text(seed, 150, LANGUAGES[seed % 4]) for seed in range(300)),
        ]
    )
]
TRAINING_DOCS += [(None, "no id"), TRAINING_DOCS[20]]
SMALL_MODEL_PARAMS = {"n_words": 40, "n_classes": 150, "dimensions": 8}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(spark, TRAINING_DOCS, clashing="word n draw"),
        words_in_memory=200,
        **SMALL_MODEL_PARAMS,
    )


def test_counts_and_unigram_scores_are_exact_when_vocabulary_exceeds_memory_limit(
    spark, model
):
    counts = Counter(
        token for _, text in TRAINING_DOCS for token in [*tokenize_words(text), None]
    )
    total = counts.total()
    texts = dict(TRAINING_DOCS) | {
        -1: "Unseen WORDS " * 9,
        -2: generate_text(999, 40_000),
    }
    rows = model.score(
        table(spark, [*texts.items(), (20, texts[20])], clashing="row score rare")
    ).collect()
    assert (
        len(model.vocabulary.words) <= 200 < len(counts) and len(rows) == len(texts) + 1
    )
    for row in rows:
        token_counts = [
            counts[token] for token in [*tokenize_words(texts[row.doc_id]), None]
        ]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts)
        )
        assert -math.inf < row.score < 0


def test_model_beats_unigram_baseline_on_unseen_text_but_not_random_words(spark, model):
    random_words = " ".join(
        generate_text(seed, 1, LANGUAGES[seed % 4]) for seed in range(200)
    )
    texts = [
        (seed, generate_text(seed, 200, LANGUAGES[seed % 4]))
        for seed in range(1000, 1020)
    ]
    rows = index_by_id(model.score(table(spark, [*texts, (0, random_words)])))
    assert all(
        rows[seed].score > rows[seed].base_score + 0.2 * rows[seed].n_tokens
        for seed, _ in texts
    )
    assert rows[0].score < rows[0].base_score


def test_model_is_independent_of_partitioning_and_memory_limit(spark, model):
    retrained = train_language_model(
        table(spark, TRAINING_DOCS[::-1]).repartition(13), **SMALL_MODEL_PARAMS
    )
    docs = table(spark, TRAINING_DOCS[:40])
    scores = (
        sorted(lm.score(docs).select("doc_id", "score").collect())
        for lm in (model, retrained)
    )
    np.testing.assert_allclose(*scores, rtol=1e-12)


def test_symbol_and_within_class_probabilities_sum_to_one(model):
    vocabulary = model.vocabulary
    sequences = np.array(
        [(7, 160, symbol, log_bilinear.END) for symbol in range(len(vocabulary.shares))]
    ).ravel()
    probs = 10 ** log_bilinear.NormalisedModel(
        model.weights, vocabulary.grouped
    ).log10_chances(sequences)
    assert probs[2::4].sum() == pytest.approx(1)
    assert (
        vocabulary.shares.sum()
        == vocabulary.n_tokens + vocabulary.n_distinct + SMALL_MODEL_PARAMS["n_classes"]
    )


@pytest.mark.parametrize("shift", [-150, 150])
def test_probabilities_are_stable_under_extreme_bias_shifts(model, shift):
    symbols, (embeddings, suffix_embeddings, biases, position_weights) = (
        model.vocabulary.grouped,
        model.weights,
    )
    sequence = np.append(
        np.random.default_rng(0).integers(len(symbols.share), size=30_000),
        log_bilinear.END,
    )
    baseline, shifted = (
        log_bilinear.NormalisedModel(
            [embeddings, suffix_embeddings, biases + offset, position_weights], symbols
        )
        for offset in (0, shift)
    )
    np.testing.assert_allclose(
        shifted.log10_chances(sequence), baseline.log10_chances(sequence), atol=1e-4
    )


def test_probabilities_sum_to_one_when_contexts_favor_different_groups(model):
    symbols = model.vocabulary.grouped
    rng = np.random.default_rng(1)
    extreme_weights = [
        rng.normal(0, 3, array.shape).astype(np.float32) for array in model.weights
    ]
    sequences = np.array(
        [
            (7, previous, symbol, log_bilinear.END)
            for previous in range(20)
            for symbol in range(len(symbols.share))
        ]
    )
    probs = 10 ** log_bilinear.NormalisedModel(extreme_weights, symbols).log10_chances(
        sequences.ravel()
    )
    np.testing.assert_allclose(probs[2::4].reshape(20, -1).sum(axis=1), 1, rtol=1e-3)


def test_scores_match_reference_softmax(spark, model):
    vocabulary = model.vocabulary
    symbols = model.vocabulary.grouped
    embeddings, suffix_embeddings, biases, position_weights = (
        array.astype(float) for array in model.weights
    )
    n_symbols = len(symbols.share)
    symbol_vectors, group_vectors, context_vectors = np.split(
        embeddings + suffix_embeddings[symbols.line_endings()], [n_symbols, -n_symbols]
    )
    counts = Counter(
        token for _, text in TRAINING_DOCS for token in [*tokenize_words(text), ""]
    )
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, generate_text(5000), TRAINING_DOCS[30][1]])
    )
    for row in model.score(table(spark, texts.items())).collect():
        tokens, expected_score, context = (
            [*tokenize_words(texts[row.doc_id]), ""],
            0.0,
            [log_bilinear.END] * 2,
        )
        token_bytes = pa.array([token.encode() for token in tokens], pa.large_binary())
        for token, symbol in zip(tokens, vocabulary.look_up(token_bytes)[0]):
            predicted = context_vectors[context].ravel() @ position_weights
            group = symbols.group[symbol]
            group_scores = np.bincount(symbols.group, symbols.share) * np.exp(
                group_vectors @ predicted + biases[n_symbols:]
            )
            member_scores = (
                (symbols.group == group)
                * symbols.share
                * np.exp(symbol_vectors @ predicted + biases[:n_symbols])
            )
            prob_given_symbol = (counts[token] + 1) / symbols.share[symbol]
            expected_score += math.log10(
                group_scores[group]
                / group_scores.sum()
                * member_scores[symbol]
                / member_scores.sum()
                * prob_given_symbol
            )
            context = [symbol, context[0]]
        assert row.score == pytest.approx(expected_score, rel=1e-5)


def test_network_learns_next_symbol_with_large_vocabulary():
    n_symbols, rng = 24_000, np.random.default_rng(0)
    # Even symbols are followed by symbol 1 and odd ones by 2, which cannot be inferred from suffix or frequency.
    first_symbols = rng.permutation(np.tile(np.arange(3, n_symbols), 12))
    sequence = (
        np.column_stack([first_symbols, 1 + first_symbols % 2, 0 * first_symbols])
        .ravel()
        .astype(np.uint16)
    )
    symbols = log_bilinear.SymbolTable.grouped(
        100.0 * np.bincount(sequence), np.zeros(n_symbols, int)
    )
    weights = log_bilinear.initial_weights(symbols, 8, 0)
    for epoch in range(4):
        log_bilinear.descend(
            weights, symbols, sequence, (epoch / 4, (epoch + 1) / 4), rng
        )
    assert sum(array.size for array in weights) < 20 * n_symbols
    assert (
        np.mean(
            10
            ** log_bilinear.NormalisedModel(weights, symbols).log10_chances(
                sequence[:90_000]
            )[1::3]
            > 0.5
        )
        > 0.95
    )


@pytest.mark.parametrize("dimensions", [3, 4])
def test_nce_gradients_match_finite_differences(dimensions):
    rng = np.random.default_rng(0)
    symbols = log_bilinear.SymbolTable.grouped(
        rng.uniform(1, 9, 40), rng.integers(3, size=40)
    )
    weights = [
        rng.normal(size=array.shape)
        for array in log_bilinear.initial_weights(symbols, dimensions, 0)
    ]
    batches = rng.integers(40, size=(70, 5, 3))
    counts = rng.random((70, 5))
    contrast_ids = symbols.contrasts(rng.integers(3, size=70), rng)

    def compute_loss(weights):
        vectors = log_bilinear.embeddings(weights, symbols)
        biases = weights[2] - math.log(contrast_ids.shape[1] // 2)
        predicted = (
            vectors[symbols.n_targets + batches[..., :2]].reshape(70, 5, -1)
            @ weights[3]
        )
        target_logits = (
            np.vecdot(predicted, vectors[batches[..., 2]]) + biases[batches[..., 2]]
        )
        group_logits, *noise_logits = np.moveaxis(
            predicted @ vectors[contrast_ids].mT + biases[contrast_ids][:, None], 2, 0
        )
        return (
            counts * np.logaddexp(0, [-target_logits, -group_logits, *noise_logits])
        ).sum()

    perturbations = [1e-6 * rng.normal(size=array.shape) for array in weights]
    loss_delta = compute_loss(
        [a + b for a, b in zip(weights, perturbations)]
    ) - compute_loss([a - b for a, b in zip(weights, perturbations)])
    gradients = log_bilinear.compute_nce_gradients(
        weights, symbols, batches, counts, contrast_ids
    )
    assert loss_delta / 2 == pytest.approx(
        sum((a * b).sum() for a, b in zip(gradients, perturbations)), rel=1e-5
    )


def test_model_trained_on_empty_corpus_has_no_known_words(spark):
    model = train_language_model(table(spark, []), **SMALL_MODEL_PARAMS)
    (row,) = model.score(table(spark, [(1, "two words")])).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and row.score < 0
    assert model.score(table(spark, [])).collect() == []
