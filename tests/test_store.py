"""Test stored tables and the jobs that must be idempotent and safe to interrupt."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.frames import assert_same_rows, collect, run_sql
from tickfold.plans import ingest, ingest_sql
from tickfold.runtime import create_local_df
from tickfold.sources import store
from tickfold.sources.store import StoredTable
from tickfold.sources.tables import read_table


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/table", ["id"])


def rows(spark, **values):
    return create_local_df(spark, values.items(), "id string, value int")


def test_upsert_inserts_updates_and_deletes(spark, table):
    table.upsert(rows(spark, a=1, b=2, c=3))
    table.upsert(rows(spark, b=20, d=4), replacing=rows(spark, b=0, c=0))
    table.upsert(rows(spark, d=None))
    assert dict(table.read().collect()) == {"a": 1, "b": 20, "d": None}
    assert dict(table.matching(rows(spark, b=0, c=0)).collect()) == {"b": 20}


def test_matching_pushes_down_key_filter_with_sentinel_dates(spark, tmp_path, capsys):
    days = [date.min, date(2025, 1, 1), date.max]
    table = StoredTable(spark, f"{tmp_path}/table", ["ts"])
    table.upsert(create_local_df(spark, zip(days), "ts date"))
    matched_df = table.matching(create_local_df(spark, zip(days[::2]), "ts date"))
    matched_df.explain("formatted")
    assert re.search(r"PushedFilters: .*In\(ts", capsys.readouterr().out)
    assert sorted(collect(matched_df)["ts"]) == days[::2]


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.publish(rows(spark, a=1))
    failing_df = spark.range(4).select(
        F.col("id").cast("string"), (F.lit(6) % F.col("id")).cast("int").alias("value")
    )
    with pytest.raises(Exception, match="BY_ZERO"):
        table.publish(failing_df)
    table.upsert(rows(spark, b=2))
    assert dict(table.read().collect()) == {"a": 1, "b": 2}


def test_compaction_writes_digest_for_few_changes_and_snapshot_for_many(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGE_COMMITS", 2)
    expected = dict.fromkeys("abcdefghijkl", 0)
    table.publish(rows(spark, **expected))
    table.upsert(rows(spark, a=1))
    table.upsert(rows(spark, a=2), replacing=rows(spark, b=expected.pop("b")))
    assert dict(table.read().collect()) == expected | {"a": 2}
    assert (
        len(list(tmp_path.glob("table/*/kind=snapshot")))
        == len(list(tmp_path.glob("table/*/kind=digest")))
        == 1
    )
    table.upsert(rows(spark, c=3, d=4))
    assert dict(table.read().collect()) == expected | {"a": 2, "c": 3, "d": 4}
    assert len(list(tmp_path.glob("table/*/kind=snapshot"))) == 2


def test_read_table_rejects_missing_columns(spark, tmp_path):
    spark.range(1).toDF("portfolio_id").write.parquet(
        f"{tmp_path}/portfolio_members.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns symbol, list_place"):
        read_table(spark, tmp_path, "portfolio_members")


def test_load_bar_history_is_idempotent(spark, odd_dir, tmp_path):
    options = {
        "symbols": ["AAA", "NOPE"],
        "period": "1y",
        "as_of": date(2025, 2, 28),
        "out_dir": tmp_path,
    }
    first_load = collect(ingest.load_bar_history(spark, odd_dir, **options))
    ingest.load_bar_history(spark, odd_dir, **options)
    assert_same_rows(collect(StoredTable(spark, f"{tmp_path}/bars").read()), first_load)
    assert set(first_load["symbol"]) == {"AAA"}
    assert (first_load["ts"].min(), first_load["ts"].max()) == (
        date(2024, 2, 29),
        date(2025, 2, 28),
    )


def test_download_merge_is_idempotent_and_independent_of_batching(spark, tmp_path):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    made_up.append_to_table(
        data_dir,
        "daily_bars",
        [made_up.bar("A", date(2025, 1, day), 1.0, hour=5) for day in (1, 2)],
    )
    ingest.load_bar_history(spark, data_dir, out_dir=out_dir)
    for download_id, hour, days in ((7, 9, (2, 3)), (8, 4, (1, 3, 4)), (6, 9, (2, 4))):
        body = "\n".join(f"2025-01-0{day},1,1,1,{download_id},1,0,0" for day in days)
        made_up.append_to_table(
            data_dir,
            "history_downloads",
            [(download_id, "A", made_up.make_timestamp(hour), body)],
        )
        merged_df = ingest.merge_downloads_into_bars(spark, data_dir, out_dir=out_dir)
    assert_same_rows(collect(merged_df), run_sql(data_dir, ingest_sql.MERGED_BARS))
