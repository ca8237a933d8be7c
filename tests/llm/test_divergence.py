"""Test source divergence against a pure-Python reference implementation, including under hash collisions."""

import re
from collections import Counter, defaultdict

from tests.llm.corpus import EDGE_CASE_TEXTS, lowered, generate_text, table
from tests.running import task_limits
from tickfold.llm import divergence
from tickfold.llm.divergence import compute_source_divergence

SCHEMA = "doc_id bigint, text string, lang string, source string"
SOURCES = ["web", "web", "web", "Books", "émigré", "\U0001f642", "～", None, ""]
ROWS = [
    (n, generate_text(n, 60, lang), lang, SOURCES[n % 9])
    for n in range(90)
    for lang in ("xa", "xd")
]
ROWS += [
    (None, text, None, source)
    for text in EDGE_CASE_TEXTS
    for source in ("a", "a", "b", None)
]
ROWS += [
    (1, generate_text(1, 40_000).upper(), "xa", "long"),
    (2, "12 34", "xa", "digits"),
    (3, "one " * 9, "", "c"),
]
ROWS += [(4, "rare words", "xb", "a"), (5, None, "xb", "b"), (6, "alone", "xc", "a")]


def reference_divergence(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smooth(term_counts, vocab):
        total = sum(term_counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab}

    for lang, sources in counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        q, p = smooth(sum(sources.values(), Counter()), vocab), {
            name: smooth(sources[name], vocab) for name in sources
        }
        for name, dist in p.items():
            distances = {
                other: sum(abs(dist[term] - p[other][term]) for term in vocab)
                for other in p
                if other != name
            }
            excess = {
                term: dist[term] - q[term]
                for term in vocab
                if sources[name][term] and dist[term] > q[term]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", excess, top_terms),
            ):
                items = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                results += [
                    (lang, name, part, *item, rank)
                    for rank, item in enumerate(items, 1)
                ]
    return sorted(results)


def run(spark, rows, **options):
    docs = table(spark, rows, SCHEMA, clashing="digest term n value rank split")
    return sorted(map(tuple, compute_source_divergence(docs, **options).collect()))


def test_divergence_matches_reference(spark):
    actual = run(spark, ROWS, min_documents=4, top_terms=7)
    assert actual == reference_divergence(ROWS, 4, 7)
    assert ("xb", "a", "pair", "b", 0, 1) in actual and not any(
        row[0] == "xc" for row in actual
    )


def test_resolves_hash_collisions(spark):
    assert run(
        spark, ROWS, min_documents=4, top_terms=7, digest_bits=9
    ) == reference_divergence(ROWS, 4, 7)


def test_small_tiles_and_saturated_filter_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_TERMS_PER_TILE", 9)
    with task_limits(spark, broadcastBytes=16):
        assert run(
            spark, ROWS, min_documents=4, top_terms=7, sources_per_tile=3
        ) == reference_divergence(ROWS, 4, 7)


def test_top_terms_break_ties_by_byte_order(spark):
    rows = [(1, "z é b ～ \U0001f642 c", "xa", "a"), (2, "other " * 20, "xa", "b")]
    actual = run(spark, rows, min_documents=1, top_terms=5)
    ranked_terms = sorted(
        (rank, item)
        for _, source, part, item, _, rank in actual
        if (source, part) == ("a", "term")
    )
    assert [item for _, item in ranked_terms] == ["b", "c", "z", "é", "～"]


def test_term_shares_are_exact_beyond_64_bits(spark):
    n = 7 * 10**13 + 1
    total = 9 * 10**14 + 7
    n_terms = 10**9 + 3
    counts = table(
        spark, [(n, total, n_terms)], "n bigint, total bigint, n_terms bigint"
    )
    assert counts.select(divergence._share("n", "total", 5)).first()[
        0
    ] == 1 + 10**9 * (n + 5) // (total + 5 * n_terms)


def test_empty_input_returns_no_rows(spark):
    assert run(spark, []) == []
