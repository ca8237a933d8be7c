"""Tests that forest scoring is distributed across tasks for tables much larger than the training set."""

import gc
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.running import task_limits
from tests.test_whole_table_models import dataset
from tickfold.models.forest import ForestSearch
from tickfold.models.serial import from_bytes, to_bytes
from tickfold.models.stands import Wave
from tickfold.runtime import core_count


def make_scoring_rows(spark, n_rows):
    """Build a DataFrame where a third of the rows have identical features and some have missing or extreme values."""
    seed = F.expr("if(id % 3 = 0, 0, id)")
    edge_case = F.expr(
        "element_at(array(null, double('nan'), 1e300, 0.5), int(if(id % 3 = 0, 4, least(id % 50 + 1, 4))))"
    )
    features = F.array(
        F.hash(seed, F.lit(0)) / 2**30,
        F.hash(seed, F.lit(1)) / 2**30,
        edge_case,
        F.lit(1.0),
    )
    df = spark.range(n_rows, numPartitions=max(core_count(spark), 24))
    return df.select(
        F.col("id").alias("row_id"),
        features.alias("features"),
        F.expr("string(id) note"),
    )


def fit_small_forest(spark, is_classification, region_bytes):
    with task_limits(spark, regionBytes=region_bytes):
        return ForestSearch(
            dataset(spark, is_classification), {"n_trees": [2], "max_depth": [8]}
        ).fitted()


@pytest.fixture
def lanes(monkeypatch):
    """Record the region of each salt bucket and the bytes per key for every tree batch scored by region."""
    calls, original_in_lanes = [], Wave.in_lanes

    def spy_in_lanes(tree_batch, bundles):
        keyed_df, regions = original_in_lanes(tree_batch, bundles)
        calls.append(
            (
                regions,
                dict(keyed_df.groupBy("key").agg(F.sum(F.length("bundle"))).collect()),
            )
        )
        return keyed_df, regions

    monkeypatch.setattr(Wave, "in_lanes", spy_in_lanes)
    return calls


def test_scoring_empty_input_returns_no_rows(spark):
    model = fit_small_forest(spark, True, 2**25)
    df = make_scoring_rows(spark, 0)
    assert model.score(df).collect() == []
    with task_limits(spark, broadcastBytes=0):
        assert model.score(df).collect() == []


def test_subtrees_of_large_region_are_split_across_tasks(spark, monkeypatch, lanes):
    monkeypatch.setattr("tickfold.models.stands.core_count", lambda _: 1)
    monkeypatch.setattr("tickfold.models.crowns._ROWS_TOGETHER", 1)
    model = ForestSearch(dataset(spark, False), {"n_trees": [24]}).fitted()
    df = make_scoring_rows(spark, 2000)
    n_bytes = model.parts.agg(F.sum(F.length("bundle"))).first()[0]
    expected = sorted(model.score(df).collect())
    with task_limits(spark, broadcastBytes=0, regionBytes=n_bytes // 8):
        assert sorted(model.score(df).collect()) == expected
    ((regions, bytes_by_key),) = lanes
    assert set(regions) == {0} and max(bytes_by_key.values()) < n_bytes / 2


def test_serialisation_round_trip_frees_memory_without_gc():
    from_bytes(to_bytes([np.ones(1)]), ())
    gc.disable()
    tracemalloc.start()
    try:
        assert all(
            from_bytes(to_bytes([np.ones(2**17)]), ())[0].all() for _ in range(20)
        )
        assert tracemalloc.get_traced_memory()[0] < 2**20
    finally:
        tracemalloc.stop()
        gc.enable()
