"""Test that broadcasting widely held histories separately adds no shuffle for the remaining histories."""

import numpy as np

from tests.running import task_limits
from tests.test_traffic import DAYS, shuffled
from tickfold.operators.panel import Panel
from tickfold.runtime import create_local_df, materialize


def test_rarely_held_history_is_shuffled_only_for_join_and_grouping(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    returns = np.random.default_rng(0).normal(scale=0.01, size=(100, len(DAYS)))
    histories = [
        (f"S{i}", DAYS[0], symbol_returns.tolist())
        for i, symbol_returns in enumerate(returns)
    ]
    histories = materialize(
        create_local_df(
            session, histories, "symbol string, first_ts date, ret array<double>"
        )
    )
    members = [
        (portfolio_id, f"S{i}")
        for portfolio_id in range(1, 100)
        for i in (0, portfolio_id)
    ]
    members = materialize(
        create_local_df(session, members, "portfolio_id bigint, symbol string")
    )
    with task_limits(session, broadcastBytes=returns.nbytes // 10):
        series_df = Panel.line_up(
            members, histories, ["portfolio_id"], shared=True
        ).series
    # The returns are shuffled twice, and the per-group dates add half the size of the returns.
    assert shuffled(series_df) < 3 * returns.nbytes
    assert [
        row.ret == returns[int(row.symbol[1:])].tolist() for row in series_df.collect()
    ] == [True] * 198
