"""Test that phrase mining matches brute-force counts, regardless of which candidates are sampled."""

import logging
import re
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, lowered, generate_text, table
from tests.running import task_limits
from tickfold.llm.collocations import (
    collocations,
    find_frequent_phrases,
    rank_collocations,
)

SCHEMA = "doc_id bigint, text string, lang string"
TEXT_SUFFIXES = [
    " Once upon\ta  time there was",
    " a time; there was",
    " é z: é Z! ÉZ z\r  z",
    " la la la la la la la",
]
ROWS = [
    (n, generate_text(n, 80, lang) + TEXT_SUFFIXES[n % 4], lang)
    for n in range(100)
    for lang in ("xa", "xd")
]
ROWS += [
    (None, text, lang)
    for text in EDGE_CASE_TEXTS
    for lang in (None, None, None, "und", "und", "und", "")
]
ROWS += [(7, generate_text(7, 20_000), "xa")]


def count_phrases(rows, min_count):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + 5, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return {key: n for key, n in counts.items() if n >= min_count}


def rank(counts, top_k, absorb_percent=100):
    scored = {}
    for (lang, phrase), freq in counts.items():
        words, total = phrase.split(" "), counts[lang, ""]
        others = (
            (text, n)
            for (other_lang, text), n in counts.items()
            if other_lang == lang and text != phrase
        )
        containing_counts = (n for text, n in others if f" {phrase} " in f" {text} ")
        if len(words) > 1 and not any(
            100 * n >= absorb_percent * freq for n in containing_counts
        ):
            splits = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            scores = [1000 * freq * total // (left * right) for left, right in splits]
            scored.setdefault(lang, []).append(
                (phrase, freq, *splits[scores.index(min(scores))], total, min(scores))
            )
    ranked = {
        lang: sorted(rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))
        for lang, rows in scored.items()
    }
    return sorted(
        (lang, i, *row)
        for lang, rows in ranked.items()
        for i, row in enumerate(rows[:top_k], 1)
    )


def mine_and_count_passes(spark, caplog, **options):
    with caplog.at_level(logging.INFO, "tickfold.llm.collocations"):
        rows = find_frequent_phrases(
            table(spark, ROWS, SCHEMA), min_count=6, **options
        ).collect()
    assert sorted(((row.lang, row.phrase), row.n) for row in rows) == sorted(
        count_phrases(ROWS, 6).items()
    )
    return sum("of the border" in message for message in caplog.messages)


@pytest.mark.parametrize("absorb_percent", [100, 60])
def test_collocations_match_brute_force(spark, absorb_percent):
    docs = table(spark, ROWS, SCHEMA, clashing="phrase n digest rank score")
    result_df = collocations(
        docs, top=150, absorb_percent=absorb_percent, min_count=6, sample_share=0.5
    )
    assert sorted(map(tuple, result_df.collect())) == rank(
        count_phrases(ROWS, 6), 150, absorb_percent
    )


def test_single_pass_when_negative_border_has_no_frequent_phrases(spark, caplog):
    assert mine_and_count_passes(spark, caplog, sample_share=1.0) == 1


@pytest.mark.parametrize("growth, n_passes", [(1, 6), (2, 4), (5, 2)])
def test_expands_negative_border_until_it_has_no_frequent_phrases(
    spark, caplog, growth, n_passes
):
    assert (
        mine_and_count_passes(spark, caplog, sample_share=0.0, growth=growth)
        == n_passes
    )


def test_filter_false_positives_do_not_affect_counts(spark, caplog):
    with task_limits(spark, broadcastBytes=300):
        assert (
            mine_and_count_passes(
                spark, caplog, sample_share=0.3, lowering=2.0, growth=1
            )
            > 1
        )


def test_scores_are_exact_beyond_64_bits_and_floored_ties_use_first_split(spark):
    scale = 10**13
    counts = {
        "": 900 * scale + 1,
        "a": 7 * scale,
        "b": 8 * scale,
        "c": 5 * scale + 1,
        "a b": 7 * scale,
        "b c": 5 * scale,
    }
    counts = {
        ("xa", phrase): n for phrase, n in (counts | {"a b c": 3 * scale + 1}).items()
    }
    rows = [(*key, len(key[1].split()), n) for key, n in counts.items()]
    actual = rank_collocations(
        table(spark, rows, "lang string, phrase string, n_words int, n bigint"), 9
    ).collect()
    assert sorted(map(tuple, actual)) == rank(counts, 9)
    assert [(row.n_left, row.n_right) for row in actual if row.phrase == "a b c"] == [
        (7 * scale, 5 * scale)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " .", "xa")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert collocations(table(spark, rows, SCHEMA), sample_share=1.0).collect() == []
