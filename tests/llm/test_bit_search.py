"""Test binary-quantised vector search against brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tests.running import task_limits
from tickfold.llm import jobs
from tickfold.llm.bit_search import (
    Quantiser,
    TopKCandidates,
    build_bit_index,
    prune_duplicate_candidates,
)
from tickfold.llm.tables import read_corpus_table
from tickfold.operators.grouped import Group, matrix_to_arrow

SCHEMA = "vec_id bigint, embedding array<double>"
RNG = np.random.default_rng(5)
VECTORS = (RNG.normal(size=(3000, 48)) + 0.5) * RNG.uniform(0.5, 2, (3000, 1))


def brute_force_knn(ids, vectors, k, step=20):
    neighbours = []
    for query_id, query in zip(ids, vectors):
        if query_id % step == 0:
            scores = (vectors * query).sum(axis=1)
            top_k = [
                i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id
            ][:k]
            neighbours += [
                (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
            ]
    return sorted(neighbours)


def search(vectors_df, k, step=20, **options):
    result_df = build_bit_index(vectors_df).search(
        vectors_df.where(F.col("vec_id") % step == 0), k, **options
    )
    return sorted(map(tuple, result_df.collect()))


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    return np.mean(
        [
            scores.get((query_id, vec_id)) == score
            for query_id, _, vec_id, score in expected
        ]
    )


def test_estimates_are_unbiased_and_within_error_bounds():
    quantiser = Quantiser.around(VECTORS.mean(axis=0), 64, seed=1)
    queries = VECTORS[:100]
    codes = quantiser.encode(VECTORS)
    products = queries @ VECTORS.T
    assert codes["bits"].shape == (3000, 8)
    estimate, ci_bound, hard_bound = (
        quantiser.query_terms(queries, z) @ quantiser.code_terms(codes)
        for z in (0, 2, math.inf)
    )
    assert np.polyfit(products.ravel(), estimate.ravel(), 1)[0] == pytest.approx(
        1, abs=0.02
    )
    assert np.mean(products > ci_bound) == pytest.approx(0.022, abs=0.006)
    assert (products <= hard_bound).all()


def test_bounds_prune_most_candidates_before_reranking():
    quantiser = Quantiser.around(VECTORS.mean(axis=0), 256, seed=0)
    ids = np.arange(3000)
    queries = Group(
        pa.table({"vec_id": ids[:100], "embedding": matrix_to_arrow(VECTORS[:100])})
    )
    candidates = TopKCandidates(quantiser, queries, 10, 3.0)
    for batch_ids in np.split(ids, 3):
        candidates.offer(
            batch_ids,
            quantiser.code_terms(quantiser.encode(VECTORS[batch_ids])),
            VECTORS[batch_ids],
        )
    assert len(candidates.hits()) == 1000 and candidates.n_reranked < 0.08 * 100 * 3000


@pytest.mark.parametrize("dimension", [1, 2, 48])
@pytest.mark.parametrize(
    "reshape",
    [
        lambda vectors: vectors * 1e-30,
        lambda vectors: vectors * 1e30,
        lambda vectors: vectors * 1e-9 + 1,
        lambda vectors: vectors * np.logspace(-20, 13, len(vectors))[:, None],
    ],
    ids=["tiny", "huge", "closer_than_single_precision", "of_all_sizes"],
)
def test_estimate_rounding_does_not_drop_neighbours(dimension, reshape):
    ids = np.arange(600)
    vectors = reshape(VECTORS[:600, :dimension])
    quantiser = Quantiser.around(vectors.mean(axis=0), 256, seed=0)
    queries = Group(
        pa.table({"vec_id": ids[::20], "embedding": matrix_to_arrow(vectors[::20])})
    )
    candidates = TopKCandidates(quantiser, queries, 5, math.inf)
    for batch_ids in np.split(ids, 6)[::-1]:
        candidates.offer(
            batch_ids,
            quantiser.code_terms(quantiser.encode(vectors[batch_ids])),
            vectors[batch_ids],
        )
    actual = [tuple(hit.values()) for hit in candidates.hits().to_pylist()]
    assert actual == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(ids, vectors, 5)
    ]


def test_recall_increases_with_bound_width(spark):
    vectors_df = table(
        spark, enumerate(VECTORS.tolist()), SCHEMA, clashing="code score rank query_id"
    ).cache()
    expected = brute_force_knn(np.arange(3000), VECTORS, 10)
    assert search(vectors_df, 10, deviations=math.inf) == expected
    assert (wide_recall := recall(search(vectors_df, 10), expected)) > 0.999
    index = build_bit_index(vectors_df, least_bits=64)
    queries = vectors_df.where("vec_id % 20 = 0")
    narrow_recall = recall(
        index.search(queries, 10, deviations=0.01).collect(), expected
    )
    assert narrow_recall < wide_recall and index.measure_recall(
        queries, 10, deviations=0.01
    ) == pytest.approx(narrow_recall)


def test_duplicate_vectors_break_ties_by_smallest_id_across_broadcast_batches(spark):
    vectors = np.where(np.arange(3000)[:, None] % 3 == 1, 3 * VECTORS[0], VECTORS)
    with task_limits(spark, broadcastBytes=50_000):
        actual = search(
            table(spark, enumerate(vectors.tolist()), SCHEMA), 10, deviations=math.inf
        )
    assert actual == brute_force_knn(np.arange(3000), vectors, 10)


def test_duplicate_pruning_keeps_smallest_ids_and_preserves_neighbours():
    rng = np.random.default_rng(2)
    ids = rng.integers(-150, 150, 900)
    vectors = VECTORS[np.minimum(rng.integers(90, size=900), 60)]
    candidates = prune_duplicate_candidates(
        Group(pa.table({"vec_id": ids, "embedding": matrix_to_arrow(vectors)})), 4
    )
    duplicate_ids = np.unique(ids[(vectors == VECTORS[60]).all(axis=1)])
    assert set(
        candidates["vec_id"][(candidates["embedding"] == VECTORS[60]).all(axis=1)]
    ) == set(duplicate_ids[:5])

    def find_nearest(query_id, query, ids, vectors):
        return sorted(
            zip(-(vectors * query).sum(axis=1)[ids != query_id], ids[ids != query_id])
        )[:4]

    for query in zip(ids, vectors):
        assert find_nearest(
            *query, candidates["vec_id"], candidates["embedding"]
        ) == find_nearest(*query, ids, vectors)


def test_all_identical_vectors_return_smallest_ids(spark):
    actual = search(
        table(spark, [(vec_id, [0.1, 0.7]) for vec_id in range(9000)], SCHEMA),
        2,
        step=9000,
    )
    assert [row[:3] for row in actual] == [(0, 1, 1), (0, 2, 2)]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0, -1.0]),
        (2, [3.0]),
        (2, [3.0]),
    ]
    assert search(table(spark, rows, SCHEMA), 5) == [
        (0, 1, 2, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 1, -3.0),
    ]
    assert (
        search(table(spark, [], SCHEMA), 5)
        == search(table(spark, [(0, [1.0])], SCHEMA), 5)
        == []
    )


def test_job_finds_true_neighbours_on_sample_data(spark, learning_dir):
    vectors = Group(read_corpus_table(spark, learning_dir, "embeddings").toArrow())
    result_df = jobs.nearest_neighbours(spark, learning_dir)
    expected = brute_force_knn(
        vectors["vec_id"], vectors["embedding"].astype(float), 20
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        result_df.count() == len(expected)
        and recall(result_df.collect(), expected) > 0.99
    )
