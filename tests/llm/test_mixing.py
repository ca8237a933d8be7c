"""Tests that water-filling allocation matches hand-computed targets and that sampling meets those targets."""

from collections import Counter
from itertools import cycle

import pytest

from tests.llm.corpus import index_by_id, table, tokenize_words
from tickfold.llm.jobs import source_mix
from tickfold.llm.mixing import (
    allocate_capped_budget,
    compute_mix_repetitions,
    mix_sources,
    named_weights,
    round_robin_weights,
)

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["B", "a", "a", "a", "a", "b", "b", "é", "￿", "\U0001f600", None, None]
ROWS = [
    (doc_id, "w w \t" * (1 + doc_id % 17), SOURCES[doc_id % 12])
    for doc_id in range(1200)
]
ROWS += [
    (-1, None, "a"),
    (-2, " ", "empty"),
    (None, "w w", "a"),
    (-3, "w " * 3000, "b"),
]


@pytest.mark.parametrize(
    "budget, targets",
    [
        (0.1, [50, 30, 20, 0]),
        (0.8, [100, 300, 400, 0]),
        (5.0, [100, 300, 1400, 0]),
        (0.0, [0, 0, 0, 0]),
    ],
)
def test_excess_budget_is_redistributed_within_caps(spark, budget, targets):
    sources = table(
        spark,
        [(50, 5.0), (150, 3.0), (700, 2.0), (100, None)],
        "source_size bigint, weight double",
    )
    allocations = (
        allocate_capped_budget(sources, budget, max_epochs=2)
        .orderBy(sources["weight"].desc())
        .collect()
    )
    assert [row.target for row in allocations] == pytest.approx(targets)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = table(spark, [(source,) for source in set(SOURCES)], "source string")
    expected = {"B": 5, "a": 2, "b": 1, "é": 5, "￿": 2, "\U0001f600": 1, None: 5}
    assert dict(round_robin_weights([5, 2, 1])(sources).collect()) == expected


def test_sampled_sizes_are_within_half_a_document_of_source_targets(spark):
    docs = table(spark, ROWS, SCHEMA, clashing="size target doc planned cut whole")
    options = {
        "weighting": round_robin_weights([5, 2, 1]),
        "budget": 1.5,
        "max_epochs": 2,
    }
    rows = compute_mix_repetitions(docs, **options).collect()
    assert len(rows) == len(ROWS) and all(
        row.taken == row.copies * row.size and row.copies <= 2 for row in rows
    )
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for source in {*SOURCES, "empty"}:
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )

    spark.conf.set("spark.tickfold.broadcastBytes", "0")
    try:
        mixed = mix_sources(docs.repartition(5), **options)
        assert mixed.columns == docs.columns
        assert Counter(row.doc_id for row in mixed.collect()) == {
            row.doc_id: row.copies for row in rows if row.copies
        }
    finally:
        spark.conf.unset("spark.tickfold.broadcastBytes")


def test_duplicate_rows_get_equal_copies_and_empty_input_returns_no_rows(spark):
    docs = table(spark, [(1, "w w", "a"), (1, "w w", "a"), (2, "w", None)], SCHEMA)
    rows = compute_mix_repetitions(docs, named_weights({"a": 1}), budget=1.5).collect()
    assert sorted((row.doc_id, row.copies) for row in rows) == [(1, 2), (1, 2), (2, 0)]
    assert (
        mix_sources(table(spark, [], SCHEMA), round_robin_weights([1])).collect() == []
    )


def test_source_mix_matches_iterative_water_filling(spark, tmp_path):
    table(spark, ROWS, SCHEMA, clashing="lang").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(tokenize_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, excess = Counter(), 1.5 * sizes.total()
    while excess > 1e-9:
        targets.update(
            {
                source: excess * weight / sum(weights.values())
                for source, weight in weights.items()
            }
        )
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in weights)
        targets = Counter(
            {
                source: min(target, 2 * sizes[source])
                for source, target in targets.items()
            }
        )
        weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * sizes[source]
        }

    rows_by_id = index_by_id(source_mix(spark, str(tmp_path)))
    sampled_sizes = Counter()
    for doc_id, text, source in ROWS:
        row = rows_by_id[doc_id]
        assert (row.size, row.source_size) == (
            len(tokenize_words(text)),
            sizes[source],
        ) and row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[source])
        sampled_sizes[source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows_by_id.values() if row.source == source) / 2
        )
