"""Test that a stream repartitions a large initial backlog by symbol once, without changing its predictions."""

import numpy as np

from tests.frames import assert_same_rows, collect
from tests.made_up import SESSIONS, bar, make_bars_from_returns, append_to_table
from tests.running import task_limits
from tickfold.runtime import keep_in_place
from tickfold.streaming import recent
from tickfold.streaming.jobs import stream_direction_calls


def test_backlog_is_cached_in_bounded_partitions_and_unpersisted(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(6)
    days = SESSIONS[-400:]
    persisted = []
    backlog = [
        row
        for symbol in "ABC"
        for row in make_bars_from_returns(symbol, days, rng.normal(0, 0.02, 400))
    ]
    append_to_table(
        tmp_path / "in",
        "daily_bars",
        [*backlog, bar("A", days[-9], 50.0, 8), bar("B", days[-5], None, 8)],
    )

    def run_stream(output_name):
        return collect(
            stream_direction_calls(
                spark, tmp_path / "in", horizons=[2, 20], out_dir=tmp_path / output_name
            )
        )

    def spy_keep_in_place(df):
        persisted.append(
            (keep_in_place(df), df.select("symbol").rdd.getNumPartitions())
        )
        return df

    monkeypatch.setattr(recent, "keep_in_place", spy_keep_in_place)
    with task_limits(spark, barsPerTask=100):
        run_stream("dealt")
    assert len(persisted) == 2 and all(
        n_partitions >= 12 and not df.storageLevel.useDisk
        for df, n_partitions in persisted
    )
    append_to_table(tmp_path / "in", "daily_bars", [bar("C", days[-150], 77.0, 9)])
    assert_same_rows(run_stream("dealt"), run_stream("plain"), rtol=0, atol=0)
