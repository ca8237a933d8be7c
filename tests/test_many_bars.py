"""Tests that bars exceeding the per-task limit are partitioned by symbol without changing results."""

import pytest

from tests.frames import assert_same_rows, collect
from tests.running import task_limits
from tests.test_traffic import shuffled
from tickfold.plans.prices import interpolate_missing_closes
from tickfold.sources import bars

N_BARS = 6000


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory):
    """Write synthetic bars for 200 symbols over 30 days, with 100 fetches per bar for the first symbol."""
    data_dir = tmp_path_factory.mktemp("market")
    fetches_df = spark.range(N_BARS).selectExpr(
        "id", "explode(sequence(1, if(id < 30, 100, 1))) AS fetch"
    )
    fetches_df.selectExpr(
        "'S' || id div 30 AS symbol",
        "date_add(date '2024-01-01', int(id % 30)) AS ts",
        *(
            f"{'bigint' if name == 'volume' else 'double'}((id + fetch) % 7) AS {name}"
            for name in bars.BAR_COLUMNS
        ),
        "timestamp_seconds(fetch) AS fetched_at",
    ).write.parquet(f"{data_dir}/daily_bars.parquet")
    return str(data_dir)


def test_bars_are_shuffled_once_into_bounded_partitions(spark, market_dir):
    with task_limits(spark, barsPerTask=400):
        filled_df = interpolate_missing_closes(spark, market_dir)
    assert shuffled(filled_df, "shuffleRecordsWritten") < 1.1 * N_BARS
    assert filled_df.rdd.getNumPartitions() >= N_BARS / 400
    assert_same_rows(
        collect(filled_df),
        collect(interpolate_missing_closes(spark, market_dir)),
        rtol=0,
        atol=0,
    )


@pytest.mark.parametrize(
    ("share", "most"),
    [(100, 200), (0.1, 200), (0.1, 1)],
    ids=["none", "some", "too_many"],
)
def test_deduplication_is_independent_of_skewed_symbol_count(
    spark, odd_dir, monkeypatch, share, most
):
    expected = collect(bars.read_latest_fetches(spark, odd_dir))
    monkeypatch.setattr(bars, "_CROWDED_SHARE", share)
    monkeypatch.setattr(bars, "_MAX_CROWDED", most)
    with task_limits(spark, barsPerTask=len(expected) // 3):
        assert_same_rows(
            collect(bars.read_latest_fetches(spark, odd_dir)), expected, rtol=0, atol=0
        )
