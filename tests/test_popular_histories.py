"""Jobs return the same rows whether all histories are broadcast or only those of widely held symbols."""

import numpy as np
import pytest

from tests.frames import collect
from tests.made_up import SESSIONS, make_bars_from_returns, append_to_table
from tests.running import task_limits
from tickfold.plans.risk import read_portfolio_panel, shrunk_covariance

SINGLE_HISTORY_BYTES = 4000


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write synthetic portfolios that each hold a shared symbol with a long history and a symbol listed later."""
    data_dir = tmp_path_factory.mktemp("market")
    rng = np.random.default_rng(0)
    lengths = {"M": 250, "A": 200, "B": 171}
    histories = (
        make_bars_from_returns(symbol, SESSIONS[-n:], rng.normal(0, 0.02, n))
        for symbol, n in lengths.items()
    )
    append_to_table(
        data_dir, "daily_bars", [row for history in histories for row in history]
    )
    append_to_table(
        data_dir,
        "portfolio_members",
        [(1, "M", 1), (1, "A", 2), (2, "M", 1), (2, "B", 2)],
    )
    return str(data_dir)


def test_only_widely_held_history_is_broadcast(spark, market_dir):
    with task_limits(spark, broadcastBytes=SINGLE_HISTORY_BYTES):
        assert [
            row.symbol
            for row in read_portfolio_panel(
                spark, market_dir, "5y", None
            ).popular.collect()
        ] == ["M"]
