"""Test exact deduplication against a pure-Python group-by."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, lowered, generate_text, table
from tickfold.llm import exact_dedup
from tickfold.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG = generate_text(0, 60_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "One",
    "ONE ",
    "É",
    "é",
    "Éa",
    "ÉA",
    LONG,
    LONG.upper(),
    LONG + "x",
    *["hot"] * 150,
]
TEXTS += [f"the same opening for all, then {i % 90}" for i in range(250)]


@pytest.mark.parametrize(
    "keep, best, n_ranges", [("smallest", min, 1), ("largest", max, 23)]
)
def test_groups_duplicates_by_normalised_text(spark, keep, best, n_ranges):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS, -5):
        groups[lowered(text)].append(doc_id)
    expected = [
        (
            doc_id,
            best(ids),
            len(ids),
            doc_id == best(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]
    docs = table(spark, enumerate(TEXTS, -5), clashing="content range run kept keep_id")
    assert sorted(
        find_exact_duplicates(docs, keep=keep, n_ranges=n_ranges).collect()
    ) == sorted(expected)


def test_hot_key_is_split_across_range_partitions(spark):
    content = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.col("id").cast("string"))
        .cast("binary")
    )
    df = spark.range(6000).select(F.col("id").alias("doc_id"), content.alias("content"))
    runs = exact_dedup._number_sorted_runs(
        df, exact_dedup._sample_range_bounds(df, 20), F.asc
    )
    assert runs.groupBy("range").count().agg(F.max("count")).first()[0] < 2 * 6000 / 20


def test_counts_identical_rows_and_keeps_one(spark):
    docs = table(
        spark, [(1, "a"), (1, "a"), (2, "A"), (None, "a"), (3, None)], clashing="kept"
    )
    actual = sorted(row[:4] for row in find_exact_duplicates(docs).collect())
    assert actual == [
        (1, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
    ]
    assert sorted(drop_exact_duplicates(docs).collect()) == [
        (1, "a", "clash"),
        (3, None, "clash"),
    ]


def test_supports_custom_normalisation(spark):
    docs = table(spark, [(1, "a "), (2, " a"), (3, "A")])
    assert {
        row.doc_id
        for row in find_exact_duplicates(docs, normalised=F.trim("text"))
        .where("kept")
        .collect()
    } == {1, 3}


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []


def test_distinct_texts_with_same_id_are_deduplicated_independently(spark):
    deduped_df = drop_exact_duplicates(
        table(spark, [(1, "a"), (1, "b"), (2, "a")]), keep="largest"
    )
    assert sorted(map(tuple, deduped_df.collect())) == [(1, "b"), (2, "a")]
