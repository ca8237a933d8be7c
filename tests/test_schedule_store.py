"""Test that reading a schedule after an upsert does not shuffle rebalances on unaffected dates."""

from datetime import date

import pytest

from tests.test_traffic import shuffled
from tickfold.runtime import create_local_df
from tickfold.sources import store


@pytest.mark.parametrize("most_listed", [200, 1], ids=["listed", "range"])
def test_only_rebalances_on_changed_dates_are_shuffled(
    spark, tmp_path, monkeypatch, most_listed
):
    monkeypatch.setattr(store, "_LEAST_SIFTED_BYTES", 0)
    monkeypatch.setattr(store, "_MAX_FILTER_VALUES", most_listed)
    session = spark.newSession()
    schema = "owner bigint, rebalance_ts date, run_no int"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = store.StoredTable(
        session, f"{tmp_path}/schedule", ["owner", "rebalance_ts"]
    )
    date_expr = "if(id = 0, NULL, date '2024-01-01' + int(id % 300)) rebalance_ts"
    initial_rows = table.publish(
        session.range(3000).selectExpr("id div 300 owner", date_expr, "1 run_no")
    ).collect()
    changes = [(0, date(2024, 10, 26), 2), (1, date(2024, 11, 20), 2)]
    deleted_key = (2, date(2024, 10, 25))
    table.upsert(
        create_local_df(session, changes, schema),
        create_local_df(session, [(*deleted_key, 0)], schema),
    )
    expected = {
        (owner, day): run_no
        for owner, day, run_no in initial_rows + changes
        if (owner, day) != deleted_key
    }

    actual_df = table.read()
    assert shuffled(actual_df, "shuffleRecordsWritten") < 100
    assert len(actual_df.collect()) == len(expected)
    assert {
        (owner, day): run_no for owner, day, run_no in actual_df.collect()
    } == expected
