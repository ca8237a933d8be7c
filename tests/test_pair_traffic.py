"""Test that member pairs, which grow quadratically with portfolio size, are not shuffled."""

import numpy as np

from tests.test_traffic import DAYS, shuffled
from tickfold.operators import risk
from tickfold.operators.panel import Panel
from tickfold.runtime import create_local_df, materialize


def test_covariance_shrinkage_does_not_shuffle_pairs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    returns = np.random.default_rng(0).normal(scale=0.01, size=(100, 30))
    histories = [
        (f"S{i}", DAYS[0], symbol_returns.tolist())
        for i, symbol_returns in enumerate(returns)
    ]
    histories = materialize(
        create_local_df(
            session, histories, "symbol string, first_ts date, ret array<double>"
        )
    )
    members = materialize(histories.selectExpr("1L AS portfolio_id", "symbol"))
    panel = Panel.line_up(members, histories, ["portfolio_id"], shared=True)
    covariances_df = risk.compute_shrunk_covariances(
        panel, risk.compute_covariance_diagnostics(panel)
    )
    assert shuffled(covariances_df, "shuffleRecordsWritten") < 5 * 100
    assert len(covariances_df.collect()) == 100**2
