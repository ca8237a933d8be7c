"""Test multi-index embedding deduplication against brute-force pairwise comparison."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import index_by_id, compute_degrees_and_components, table
from tickfold.llm.embedding_dedup import (
    MultiIndex,
    measure_recall,
    find_near_duplicate_vectors,
    normalize_vectors,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_vectors(vectors, cosines, rng):
    """Rotate unit ``vectors`` in random directions so they have the given cosine similarities to the originals."""
    directions = rng.normal(size=vectors.shape)
    directions = normalize_vectors(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * directions


def get_actual_and_expected(spark, vectors, labels, **options):
    df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        SCHEMA,
        clashing="node id cell",
    )
    adjacency = ((vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)).tolist()
    result_df = find_near_duplicate_vectors(df, **options)
    actual = {key: row[1:3] for key, row in index_by_id(result_df).items()}
    expected = compute_degrees_and_components(
        range(len(vectors)), lambda left, right: adjacency[left][right]
    )
    n_actual, n_expected = (
        sum(result[key][0] for key in range(0, len(vectors), 3))
        for result in (actual, expected)
    )
    assert measure_recall(df, result_df, every=3) == n_actual / n_expected
    return actual, expected


def test_high_recall_just_above_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(800, 64)))
    labels = rng.integers(3, size=800)
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.979, 0.983, 800), rng)]
    )
    actual, expected = get_actual_and_expected(
        spark, vectors, np.tile(labels, 2), rows_per_cell=8, sample_rows=500
    )
    assert all(actual[key][0] <= expected[key][0] for key in expected)
    assert (
        sum(n_links for n_links, _ in actual.values())
        >= 0.97 * sum(n_links for n_links, _ in expected.values())
        > 0
    )


def test_tiled_join_is_exact_for_cluster_duplicates_and_chain(spark):
    rng = np.random.default_rng(1)
    background = normalize_vectors(rng.normal(size=(200, 8)))
    cluster = rotate_vectors(
        np.tile(background[0], (150, 1)), rng.uniform(0.985, 1, 150), rng
    )
    angles = 0.15 * rng.permutation(40)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 6)))
    vectors = np.vstack(
        [background, cluster, np.tile(cluster[3], (60, 1)), chain, cluster[:5]]
    )
    actual, expected = get_actual_and_expected(
        spark,
        vectors,
        np.repeat([0, 1], [len(vectors) - 5, 5]),
        recall=1.0,
        tile_rows=32,
    )
    assert actual == expected


def test_loose_cluster_shuffles_few_rows_per_vector(spark, tile_rows):
    rng = np.random.default_rng(3)
    cluster = rotate_vectors(
        np.tile(normalize_vectors(rng.normal(size=(1, 64))), (16_000, 1)),
        np.full(16_000, 0.992),
        rng,
    )
    df = table(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster.tolist())],
        SCHEMA,
    )
    actual = index_by_id(find_near_duplicate_vectors(df))
    expected = (cluster[:300] @ cluster.T >= 0.98).sum(axis=1) - 1
    n_links = np.array([actual[vec_id].n_links for vec_id in range(300)])
    assert (n_links <= expected).all() and n_links.sum() >= 0.99 * expected.sum()
    assert tile_rows[0] < 8 * 16_000


def test_similarity_threshold_is_inclusive(spark):
    df = table(
        spark,
        [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.0000001], 0)],
        SCHEMA,
    )
    actual = index_by_id(find_near_duplicate_vectors(df, threshold=0.8, recall=1.0))
    assert [actual[vec_id].n_links for vec_id in (1, 2, 3)] == [1, 1, 0]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None)]
    singletons = {row[0]: (0, row[0], True) for row in rows} | {33: (0, 33, True)}
    rows += [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    actual = find_near_duplicate_vectors(
        table(spark, [*rows, (33, [1.0, 1.0, 0.0], 1)], SCHEMA)
    ).collect()
    expected = singletons | {30: (1, 30, True), 31: (1, 30, False)}
    assert sorted((row[0], row[1:]) for row in actual) == sorted(expected.items())
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("reach", [0.3, math.inf])
def test_traversal_visits_cells_within_search_radius_nearest_first(reach):
    vectors = normalize_vectors(np.random.default_rng(2).normal(size=(100, 7)))
    index = replace(MultiIndex.fit(vectors, 5, 0.98, 0.9, seed=0), reach=reach)
    rows, cells = map(np.concatenate, zip(*index.traverse(vectors)))
    for row, (first_half_dists, second_half_dists) in enumerate(
        zip(*index.distances(vectors))
    ):
        cell_dists = np.add.outer(first_half_dists, second_half_dists).ravel()
        assert cells[rows == row].tolist() == [
            cell for cell in np.argsort(cell_dists) if cell_dists[cell] <= reach
        ]
