"""Test that small updates to a large stored table shuffle only the rows in the affected key ranges."""

from datetime import date

import pytest

from tests.frames import assert_same_rows, collect
from tests.running import task_limits
from tests.test_traffic import shuffled
from tickfold.plans import upkeep
from tickfold.runtime import create_local_df, materialize_step
from tickfold.sources import store


def test_only_rows_in_changed_key_ranges_are_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "_LEAST_SIFTED_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = store.StoredTable(session, f"{tmp_path}/table", ["name", "ts"])
    schema = "name bigint, ts date, value int"
    initial_df = session.range(3000).selectExpr(
        "id div 300 name", "date '2024-01-01' + int(id % 300) ts", "0 value"
    )
    expected = {
        (name, ts): value for name, ts, value in table.publish(initial_df).collect()
    }
    changes = [
        (0, date(2024, 1, 2), 1),
        (0, date(2024, 1, 9), 2),
        (1, date(2024, 10, 1), 3),
        (99, date(2024, 5, 5), 4),
    ]
    batch_df = create_local_df(session, changes, schema)
    deleted_key = (2, date(2024, 3, 3))
    table.upsert(batch_df, create_local_df(session, [(*deleted_key, 0)], schema))
    expected |= {(name, ts): value for name, ts, value in changes}
    del expected[deleted_key]

    assert sorted(map(tuple, table.read().collect())) == sorted(
        (*key, value) for key, value in expected.items()
    )
    assert sorted(map(tuple, table.matching(batch_df).collect())) == changes
    assert shuffled(table.read(), "shuffleRecordsWritten") < 100
    assert shuffled(table.matching(batch_df), "shuffleRecordsWritten") < 100


def test_refresh_does_not_materialize_unchanged_features(
    spark, sample_dir, monkeypatch
):
    expected = collect(upkeep.refresh_feature_table(spark, sample_dir, horizons=[2]))
    steps = []

    def spy_materialize_step(df):
        steps.append(collect(materialized_df := materialize_step(df)))
        return materialized_df

    monkeypatch.setattr(upkeep, "materialize_step", spy_materialize_step)
    monkeypatch.setattr(store, "_LEAST_SIFTED_BYTES", 0)
    with task_limits(spark, barsPerTask=len(expected) // 2):
        actual = collect(upkeep.refresh_feature_table(spark, sample_dir, horizons=[2]))
    assert_same_rows(actual, expected, rtol=0, atol=0)
    assert (
        steps[0]["close_ratio_2"].count()
        == (actual["outcome"] != "kept").sum()
        < len(steps[0])
    )
