"""Test that each stream matches its batch SQL reference regardless of batching, late data or replays."""

from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.frames import assert_same_rows, collect, run_sql
from tests.made_up import (
    SESSIONS,
    bar,
    make_timestamp,
    make_bars_from_returns,
    append_to_table,
)
from tests.running import job_name
from tickfold.runtime import run_concurrently
from tickfold.sources.store import StoredTable
from tickfold.streaming import jobs, jobs_sql

DAYS = [date(2025, 1, 30), date(2025, 1, 31), date(2025, 2, 3), date(2025, 2, 4)]
EARLY_BARS = [
    bar(symbol, ts, 10.0 + (day * ord(symbol)) % 3, hour=5)
    for symbol in "ABC"
    for day, ts in enumerate(DAYS)
]
# A duplicate, a stale fetch, a restatement, a new session, and fetches that invalidate every bar of one symbol.
LATE_BARS = [
    EARLY_BARS[0],
    bar("A", DAYS[3], 99.0, hour=1),
    bar("B", DAYS[2], 10.5, hour=9),
    bar("A", date(2025, 2, 5), 12.5),
    *(bar("C", ts, None, hour=9) for ts in DAYS),
]
EARLY_FORECASTS = [
    (forecaster, "A", ts, 0.7, None, make_timestamp(5))
    for forecaster in ("north", "south")
    for ts in DAYS
]
# A duplicate, a stale forecast, a revision, and a revision that leaves a month with no scored forecasts.
LATE_FORECASTS = [
    EARLY_FORECASTS[0],
    ("north", "A", DAYS[0], 0.1, None, make_timestamp(1)),
    ("north", "A", DAYS[1], 0.2, None, make_timestamp(9)),
    ("south", "A", DAYS[2], 70.0, None, make_timestamp(9)),
]
# Maps each job to its reference SQL and the last table it writes.
STREAMS = {
    jobs.stream_bar_upserts: (jobs_sql.LIVE_BARS, "live_bars"),
    jobs.stream_latest_features: (jobs_sql.LATEST_FEATURES, "latest_features"),
    jobs.stream_portfolio_risk: (jobs_sql.PORTFOLIO_RISK, "portfolio_risk"),
    jobs.stream_forecast_scores: (jobs_sql.MONTHLY_SCORES, "monthly_scores"),
}


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Return each job's input directory and result after an initial run, a failure on late data, and a restart."""
    job_dirs = {job: tmp_path_factory.mktemp("stream") for job in STREAMS}
    original_upsert = StoredTable.upsert
    paths_to_fail = set()

    def upsert_or_fail_once(table, *args, **kwargs):
        if table.path in paths_to_fail:
            paths_to_fail.remove(table.path)
            raise OSError("the storage is away")
        original_upsert(table, *args, **kwargs)

    def run_with_restart(job):
        data_dir = job_dirs[job] / "in"
        out_dir = job_dirs[job] / "out"
        append_to_table(
            data_dir,
            "portfolio_members",
            [(1, "A", 1), (1, "B", 2), (2, "A", 1), (2, "C", 2)],
        )
        append_to_table(data_dir, "daily_bars", EARLY_BARS)
        append_to_table(data_dir, "outside_forecasts", EARLY_FORECASTS)
        job(spark, data_dir, out_dir=out_dir)
        late_input = (
            ("outside_forecasts", LATE_FORECASTS)
            if job is jobs.stream_forecast_scores
            else ("daily_bars", LATE_BARS)
        )
        append_to_table(data_dir, *late_input)
        paths_to_fail.add(f"{out_dir}/{STREAMS[job][1]}")
        with pytest.raises(StreamingQueryException):
            job(spark, data_dir, out_dir=out_dir)
        return data_dir, collect(job(spark, data_dir, out_dir=out_dir))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "upsert", upsert_or_fail_once)
        return dict(zip(STREAMS, run_concurrently(spark, run_with_restart, STREAMS)))


@pytest.mark.parametrize("job", STREAMS, ids=job_name)
def test_restarted_stream_does_not_lose_or_duplicate_rows(resumed, job):
    data_dir, actual = resumed[job]
    assert len(actual)
    assert_same_rows(actual, run_sql(data_dir, STREAMS[job][0]))


def test_restarted_streams_match_hand_computed_values(resumed):
    live_bars, features, portfolios, scores = (result for _, result in resumed.values())
    bars = live_bars.set_index(["symbol", "ts"])[["close_price", "n_fetches"]]
    refetched = bars.loc[[("A", DAYS[0]), ("A", DAYS[3]), ("B", DAYS[2])]]
    assert refetched.to_numpy().tolist() == [[10, 1], [10, 2], [10.5, 2]]
    # A closes at 10, 12, 11, 10 and 12.5, and B at 10, 10, 10.5 and 10.
    latest_features = features.sort_values("symbol")[
        ["close_price", "ret", "close_ratio_2", "trend_2"]
    ]
    np.testing.assert_allclose(
        latest_features, [[12.5, 0.25, 12.5 / 11.25, 1], [10, -1 / 21, 10 / 10.25, 1]]
    )
    expected_drawdown = (1 + (0.05 - 1 / 12) / 2) * (1 - (1 / 11 + 1 / 21) / 2) - 1
    np.testing.assert_allclose(
        portfolios[["portfolio_id", "n_days", "max_drawdown"]],
        [[1, 3, expected_drawdown]],
    )
    confusion_counts = scores.sort_values(["forecaster", "month_start"])[
        ["tp", "fp", "fn", "tn"]
    ]
    assert confusion_counts.to_numpy().tolist() == [
        [1, 0, 0, 1],
        [0, 1, 0, 0],
        [1, 1, 0, 0],
    ]


@pytest.mark.parametrize(
    "job",
    [jobs.stream_bar_upserts, partial(jobs.stream_latest_features, horizons=[2])],
    ids=job_name,
)
def test_new_day_for_many_symbols_skips_earlier_year_partitions(spark, tmp_path, job):
    data_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    symbols = [f"S{i}" for i in range(250)]
    append_to_table(
        data_dir,
        "daily_bars",
        [bar(symbol, ts, 10.0) for symbol in symbols for ts in SESSIONS[:-1:5]],
    )
    job(spark, data_dir, out_dir=out_dir)
    # Corrupt the files in the 2024 partitions so that reading any of them fails.
    original_contents = {
        path: path.read_bytes() for path in out_dir.glob("*/*/*/ts_year=2024/*.parquet")
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    append_to_table(
        data_dir, "daily_bars", [bar(symbol, SESSIONS[-1], 30.0) for symbol in symbols]
    )
    result_df = job(spark, data_dir, out_dir=out_dir)
    for path, content in original_contents.items():
        path.write_bytes(content)
    latest_rows = collect(result_df).query("close_price == 30")
    assert original_contents and sorted(latest_rows["symbol"]) == sorted(symbols)
    assert set(latest_rows.get("close_ratio_2", [1.5])) == {1.5}


def test_restatements_older_than_retained_tail_match_fresh_stream(spark, tmp_path):
    rng = np.random.default_rng(6)
    data_dir = tmp_path / "in"
    days = SESSIONS[-400:]
    histories = {
        symbol: make_bars_from_returns(symbol, days, rng.normal(0, 0.02, 400))
        for symbol in "ABC"
    }
    # A restatement of an old bar, an invalid bar, a new bar, and enough invalid bars to empty a symbol's retained tail.
    late_bars = [
        bar("A", days[-150], 77.0, 9),
        bar("B", days[-5], None, 9),
        histories["B"].pop(),
    ]
    late_bars += [bar("C", ts, -1.0, 9) for ts in days[-100:]]
    stream_jobs = (jobs.stream_direction_calls, jobs.stream_latest_features)
    streams = [partial(job, spark, data_dir, horizons=[2, 20]) for job in stream_jobs]
    append_to_table(data_dir, "daily_bars", sum(histories.values(), []))
    initial_predictions, _ = run_concurrently(
        spark, lambda stream: collect(stream(out_dir=tmp_path / "out")), streams
    )
    append_to_table(data_dir, "daily_bars", late_bars)
    runs = [
        partial(stream, out_dir=tmp_path / output_name)
        for stream in streams
        for output_name in ("out", "fresh")
    ]
    predictions, fresh_predictions, features, fresh_features = run_concurrently(
        spark, lambda run: collect(run()), runs
    )
    assert_same_rows(predictions, fresh_predictions, rtol=0, atol=0)
    assert_same_rows(features, fresh_features, rtol=0, atol=0)
    n_serving_days = sum(ts.year == 2025 for ts in days)
    assert predictions.groupby("symbol").size().to_dict() == {
        "A": n_serving_days,
        "B": n_serving_days - 1,
        "C": n_serving_days - 100,
    }
    assert set(predictions["n_train"]) == {400 - n_serving_days - 20 - 1}
    assert 77.0 in set(predictions["close_price"]) - set(
        initial_predictions["close_price"]
    )
    assert len(list(tmp_path.glob("out/direction_models/*"))) == 1


def test_result_is_independent_of_micro_batch_boundaries(spark, odd_dir):
    actual = collect(jobs.stream_bar_upserts(spark, odd_dir, files_per_batch=1))
    assert_same_rows(actual, run_sql(odd_dir, jobs_sql.LIVE_BARS))
