"""A portfolio that spans several blocks shuffles only its own members' histories."""

import numpy as np
import pytest

from tests.frames import assert_same_rows, collect
from tests.running import task_limits
from tests.test_traffic import DAYS, shuffled
from tickfold.operators import risk
from tickfold.operators.panel import Panel
from tickfold.runtime import create_local_df, materialize, scratch_scope

N_SYMBOLS = 300
HISTORY_BYTES = N_SYMBOLS * len(DAYS) * 8


@pytest.fixture(scope="module")
def panel(spark):
    """Build one wide portfolio of six synthetic symbols and many narrow ones holding the remaining symbols."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    returns = np.random.default_rng(0).normal(scale=0.01, size=(N_SYMBOLS, len(DAYS)))
    histories = [
        (f"S{i}", DAYS[0], series.tolist()) for i, series in enumerate(returns)
    ]
    histories = create_local_df(
        session, histories, "symbol string, first_ts date, ret array<double>"
    )
    members = [(max(i // 3, 1), f"S{i}") for i in range(N_SYMBOLS)]
    members = create_local_df(session, members, "portfolio_id bigint, symbol string")
    with task_limits(
        session, broadcastBytes=HISTORY_BYTES // 10, membersPerBlock=4
    ), scratch_scope(session):
        yield Panel.line_up(
            materialize(members), materialize(histories), ["portfolio_id"], shared=True
        )


def test_wide_portfolio_does_not_shuffle_unrelated_histories(panel):
    assert shuffled(panel.wide().series) < HISTORY_BYTES / 10


@pytest.mark.parametrize(
    "dropped", ["'S0'", "'S0', 'S1'"], ids=["still_wide", "now_narrow"]
)
def test_reduced_portfolio_retains_member_histories(panel, dropped):
    members = panel.members.where(f"symbol NOT IN ({dropped})")
    actual = risk.compute_mean_returns(panel.gathered().reduced_to(members))
    assert_same_rows(
        collect(actual),
        collect(risk.compute_mean_returns(panel.with_members(members))),
        rtol=0,
        atol=0,
    )


def test_covariances_of_gathered_series_do_not_reshuffle_all_histories(panel):
    gathered = panel.gathered()
    covariances = risk.compute_shrunk_covariances(
        gathered, risk.compute_covariance_diagnostics(gathered)
    )
    assert shuffled(covariances) < HISTORY_BYTES / 2
    assert len(covariances.collect()) == 6**2 + 3 * (N_SYMBOLS - 6)
