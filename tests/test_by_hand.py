"""End-to-end job tests on small synthetic inputs with hand-computed expected results."""

from datetime import date

import pytest

from tests.made_up import SESSIONS, bar, make_timestamp, append_to_table
from tickfold.plans import ingest, scorecards, upkeep
from tickfold.sources.store import StoredTable

DAYS = [date(2025, 3, day) for day in (3, 4, 5, 6, 7, 10)]


def make_price_history(symbol, *closes, days=DAYS):
    return [bar(symbol, ts, float(close)) for ts, close in zip(days, closes)]


def collect_sorted_rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_download_lines_are_parsed_or_flagged_invalid(spark, tmp_path):
    # Synthetic response containing malformed lines.
    lines = [
        "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits",
        "2025-03-03 00:00:00+09:00,1.5,n/a,1,2.25,5000000000,0,0\r",
        "",
        "2025-02-30,1,1,1,1,1,0,0",
        "2025-03-04,1,1,1,-2,1,0,0",
        "2025-03-05,1,1",
    ]
    append_to_table(
        tmp_path, "history_downloads", [(1, "A", make_timestamp(0), "\n".join(lines))]
    )
    parsed_df = ingest.parse_history_downloads(spark, tmp_path)
    assert collect_sorted_rows(
        parsed_df, "line_no", "status", "ts", "high_price", "close_price", "volume"
    ) == [
        (2, "ok", DAYS[0], None, 2.25, 5_000_000_000),
        (4, "bad_date", None, 1.0, 1.0, 1),
        (5, "bad_close", DAYS[1], 1.0, -2.0, 1),
        (6, "short", None, None, None, None),
    ]


def test_outcomes_are_limited_to_desk_forecast_date_range(spark, tmp_path):
    append_to_table(tmp_path, "daily_bars", make_price_history("A", 5, 6, 7, 6, 6, 9))
    forecasts = [(DAYS[1], 0.1, 1), (DAYS[1], 0.9, 2), (DAYS[3], 0.3, 1)]
    forecast_rows = [
        ("desk", "A", ts, prob_up, None, make_timestamp(hour))
        for ts, prob_up, hour in forecasts
    ]
    append_to_table(tmp_path, "outside_forecasts", forecast_rows)
    actual = collect_sorted_rows(
        scorecards.join_forecasts_to_outcomes(spark, tmp_path), "ts", "prob_up", "label"
    )
    assert actual == [(DAYS[1], 0.9, 1), (DAYS[2], None, 0), (DAYS[3], 0.3, 0)]


def test_refresh_updates_dependent_rows_idempotently_after_failed_write(
    spark, tmp_path, monkeypatch
):
    days = SESSIONS[:12]
    data_dir = tmp_path / "in"
    options = {"horizons": [2], "out_dir": tmp_path / "out"}
    append_to_table(
        data_dir, "daily_bars", make_price_history("A", *[2] * 11, days=days)
    )
    # A restated close, a bar whose volume becomes null, an unchanged bar, and a new session.
    updates = [(4, 6, 1), (8, 2, "n/a"), (9, 2, 1), (11, 3, 1)]
    body = "\n".join(
        f"{days[day_idx]},1,1,1,{close},{volume},0,0"
        for day_idx, close, volume in updates
    )
    append_to_table(data_dir, "history_downloads", [(1, "A", make_timestamp(9), body)])
    original_upsert = StoredTable.upsert

    def fail_before_last_write(table, *args):
        if table.path.endswith("featured_bars"):
            raise OSError("the storage is away")
        original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(StoredTable, "upsert", fail_before_last_write)
        upkeep.refresh_feature_table(spark, data_dir, **options)
    for _ in range(2):
        actual = collect_sorted_rows(
            upkeep.refresh_feature_table(spark, data_dir, **options).drop("symbol"), "*"
        )
        assert actual == [
            (days[2], 0, 1.0, 0, "kept"),
            (days[3], 1, 1.0, 0, "updated"),
            (days[4], 0, 1.5, 1, "updated"),
            (days[5], 0, 0.5, 1, "updated"),
            (days[6], 0, 1.0, 0, "updated"),
            (days[7], 0, 1.0, 0, "kept"),
            (days[9], 0, 1.0, 0, "kept"),
            (days[10], 1, 1.0, 0, "inserted"),
        ]
    assert spark.read.parquet(f"{tmp_path}/out/features/commit=2").count() == 6
