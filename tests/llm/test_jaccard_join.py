"""Test the MinHash join against brute-force pairwise comparison of n-gram sets."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    compute_degrees_and_components,
    generate_text,
    table,
    tokenize_words,
)
from tickfold.llm.jaccard_join import choose_bands, drop_near_duplicates, jaccard_join
from tickfold.llm.links import connected_components


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_jaccard_join(texts, n, threshold):
    def get_ngrams(words):
        return {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n + 1, bool(words)))
        }

    ngrams = {
        doc_id: get_ngrams(tokenize_words(text)) for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        overlap = len(ngrams[left] & ngrams[right])
        return (
            overlap > 0
            and overlap / (len(ngrams[left]) + len(ngrams[right]) - overlap)
            >= threshold
        )

    return compute_degrees_and_components(list(texts), is_similar)


@pytest.mark.parametrize("n, threshold, tile_rows", [(5, 0.8, 16), (3, 0.6, 256)])
def test_links_and_components_match_brute_force(spark, n, threshold, tile_rows):
    words = generate_text(1, 700).split()
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b\nc",
        "a b c d",
        long_text,
        apply_random_edits(long_text, 300, 0),
        long_text[:80_000],
    ]
    texts += [
        apply_random_edits(generate_text(3), seed % 4, seed) for seed in range(120)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 600, 8)]
    texts += [
        f"{generate_text(4, 90)} {generate_text(seed, 25)}" for seed in range(100, 160)
    ]
    texts += [" ".join(f"w{i}" for i in range(size)) for size in (84, 104, 130)]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts, -50))
    docs = table(spark, texts.items(), clashing="node id size bands kept")
    actual = index_by_id(
        jaccard_join(
            docs, n=n, threshold=threshold, recall=0.99999, tile_rows=tile_rows
        )
    )
    assert {key: row[1:3] for key, row in actual.items()} == brute_force_jaccard_join(
        texts, n, threshold
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, tile_rows):
    texts = [
        apply_random_edits(generate_text(3, 200), 1, seed) for seed in range(3000)
    ] + [apply_random_edits(generate_text(3, 200), 5, -1)]
    actual = index_by_id(jaccard_join(table(spark, enumerate(texts)), tile_rows=16))
    outlier_links = [
        brute_force_jaccard_join({0: text, 1: texts[-1]}, 5, 0.8)[0][0]
        for text in texts[:-1]
    ]
    assert [actual[doc_id].n_links for doc_id in range(3001)] == [
        *(2999 + n for n in outlier_links),
        sum(outlier_links),
    ]
    assert {row.class_id for row in actual.values()} == {0}
    assert tile_rows[0] < 5 * len(texts)


def test_pages_sharing_only_boilerplate_are_not_compared_pairwise(spark, tile_rows):
    boilerplate = generate_text(1, 150)
    for n_pages in (4000, 8000):
        pages = [
            f"{boilerplate} {generate_text(seed, 30)}" for seed in range(2, n_pages + 2)
        ]
        actual = index_by_id(
            jaccard_join(
                table(
                    spark,
                    enumerate(
                        [*pages, apply_random_edits(pages[7], 1, 0), boilerplate]
                    ),
                )
            )
        )
        # Every page is over 80% boilerplate, so its link to the boilerplate-only document must still be found.
        assert [actual[doc_id].n_links for doc_id in range(n_pages)] == [
            1 + (page == 7) for page in range(n_pages)
        ]
    assert tile_rows[1] < min(2.5 * tile_rows[0], 8 * 8000)


def test_distinct_texts_with_same_id_are_deduplicated_independently(spark):
    rows = [
        (1, generate_text(7, 200)),
        (1, generate_text(8, 200)),
        (0, apply_random_edits(generate_text(7, 200), 1, 0)),
        (2, generate_text(8, 200)),
    ]
    assert sorted(map(tuple, drop_near_duplicates(table(spark, rows)).collect())) == [
        rows[2],
        rows[1],
    ]


def test_keeps_one_row_per_component(spark):
    text = generate_text(7, 200)
    rows = [
        (4, text),
        (2, apply_random_edits(text, 1, 0)),
        (2, apply_random_edits(text, 1, 0)),
        (None, text),
        (5, None),
        (6, ""),
        (7, "other"),
    ]
    deduped_df = drop_near_duplicates(table(spark, rows, clashing="kept"))
    assert deduped_df.columns == ["doc_id", "text", "kept"]
    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 5, 6, 7]
    assert jaccard_join(table(spark, [])).collect() == []


def test_choose_bands_meets_target_recall_with_max_rows_per_band():
    bands, rows = choose_bands(0.8, 0.9999, 128)
    assert (bands, rows) == (24, 5) and 1 - (1 - 0.8**rows) ** bands >= 0.9999
    assert choose_bands(1.0, 0.9, 16) == (1, 16)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_bands(0.1, 0.9999, 8)


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
        (3000, 3000),
    ]
    roots = dict(
        connected_components(table(spark, edges, "a bigint, b bigint")).collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
