"""Test that tied optima resolve to the minimum-norm solution and that redundant holdings are pruned in order."""

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.frames import assert_same_rows, collect, run_sql
from tests.running import JobResults, task_limits
from tickfold.kernels.quadratic import solve_bounded
from tickfold.plans import allocation, risk_sql


@pytest.mark.parametrize("seed", range(40))
def test_minimum_norm_solution_matches_vanishing_ridge_limit(seed):
    rng = np.random.default_rng(seed)
    base_returns = rng.normal(size=(rng.choice([3, 5, 30]), 6))
    returns = np.column_stack(
        [
            base_returns,
            base_returns[:, [0, 0, 1]],
            base_returns[:, :2].mean(axis=1),
            np.zeros((len(base_returns), seed % 3)),
        ]
    )
    covariance = np.cov(returns.T)[None]
    means = returns.mean(axis=0)
    reward = np.outer([0, 0, 0.3, 0.3, 5, 0.3], means)[None]
    lower, upper = np.array(
        [[0, 1], [-0.2, 0.25], [0, 0.5], [0.02, 0.15], [0, 0.3], [-1, 1]]
    ).T[..., None]
    # A large ridge biases a near-singular problem and a small one is lost to rounding error, so use the closest solution.
    ridges = np.multiply.outer([1e-8, 1e-9, 1e-10], np.eye(len(means)))
    ridge_solutions = solve_bounded(
        covariance + ridges, np.repeat(reward, 3, axis=0), lower, upper, definite=True
    )
    actual = solve_bounded(covariance, reward, lower, upper)
    assert abs(ridge_solutions - actual).max(axis=2).min(axis=0).max() < 2e-5
    np.testing.assert_allclose(
        actual[..., [6, 7, 8]], actual[..., [0, 0, 1]], atol=1e-9
    )
    np.testing.assert_allclose(actual.sum(axis=-1), 1, atol=1e-10)


def test_high_variance_asset_does_not_cause_false_ties():
    covariance = np.diag([3, 1e-13, 3e-13])[None]
    bounds = (np.zeros((1, 1)), np.ones((1, 1)))
    expected = solve_bounded(covariance, np.zeros((1, 1, 3)), *bounds, definite=True)
    np.testing.assert_array_equal(
        solve_bounded(covariance, np.zeros((1, 1, 3)), *bounds), expected
    )


def test_identical_members_have_equal_weights_along_frontier(spark, odd_dir):
    actual = collect(
        allocation.efficient_frontier_weights(spark, odd_dir).where("portfolio_id = 15")
    )
    weights = actual.pivot(
        index="grid_index", columns="symbol", values="weight"
    ).fillna(0)
    assert (weights["AAA"] > 0).all()
    np.testing.assert_allclose(weights["AAA"][1:], weights["TWIN"][1:], atol=1e-9)


def test_pruning_is_consistent_with_correlated_pairs_and_allocation_study(
    spark, data_dir
):
    jobs = allocation.prune_redundant_holdings, allocation.shrunk_allocation_study
    runs = JobResults(spark, data_dir, jobs)
    key_cols = ["portfolio_id", "symbol"]
    actual = runs[jobs[0]]
    study = runs[jobs[1]].rename(columns={"weight": "full_weight"})
    assert_same_rows(
        actual[[*key_cols, "full_weight"]], study[[*key_cols, "full_weight"]]
    )
    assert len(runs.stored(jobs[0], "pruned_lists")) == actual["kept"].sum()

    correlated_pairs = {
        (row[0], frozenset(row[1:3]))
        for row in run_sql(data_dir, risk_sql.CORRELATED_PAIRS).to_numpy()
    }
    ordered_members_sql = """SELECT portfolio_id, symbol FROM portfolio_members JOIN portfolios USING (portfolio_id)
        GROUP BY ALL ORDER BY max(symbol <> benchmark_symbol), min(list_place), symbol"""
    panels = run_sql(data_dir, risk_sql.ALIGNED_PANEL).groupby("portfolio_id")
    for portfolio_id, holdings in (
        run_sql(data_dir, ordered_members_sql).merge(actual).groupby("portfolio_id")
    ):
        retained_symbols, returns = [], panels.get_group(portfolio_id).pivot(
            index="ts", columns="symbol", values="ret"
        )
        for row in holdings.itertuples():
            matches = [
                symbol
                for symbol in retained_symbols
                if (portfolio_id, frozenset([symbol, row.symbol])) in correlated_pairs
            ]
            assert (
                (row.replaced_by, row.pruned_weight) == (matches[0], 0)
                if matches
                else pd.isna(row.replaced_by)
            )
            retained_symbols += [] if matches else [row.symbol]
        assert holdings.query("kept")["symbol"].tolist() == retained_symbols
        for weighting in ("full", "pruned"):
            daily_returns = (
                returns[holdings["symbol"]] @ holdings[f"{weighting}_weight"].to_numpy()
            )
            np.testing.assert_allclose(
                holdings[f"{weighting}_volatility"],
                np.sqrt(252) * daily_returns.std(),
                atol=1e-12,
            )


@pytest.mark.parametrize("block_size", [3, 512])
def test_pruning_is_not_transitive_and_reestimates_on_retained_members(
    spark, tmp_path, block_size
):
    # Each symbol correlates at about 0.87 with the next, and at about 0.5 with the one after that.
    symbols, (factor_a, factor_b) = [
        "ZMKT0",
        "E",
        "D",
        "C",
        "B",
    ], np.random.default_rng(3).normal(0, 0.02, (2, 200))
    return_series = (
        np.cos(0.52 * i) * factor_a + np.sin(0.52 * i) * factor_b for i in range(5)
    )
    bars = (
        bar
        for symbol, returns in zip(symbols, return_series)
        for bar in made_up.make_bars_from_returns(
            symbol, made_up.SESSIONS[-200:], returns
        )
    )
    made_up.append_to_table(tmp_path, "daily_bars", bars)
    members = [
        (1, symbol, position or 9) for position, symbol in enumerate(symbols)
    ] + [(2, symbol, 1) for symbol in symbols[::2]]
    made_up.append_to_table(tmp_path, "portfolio_members", members)
    made_up.append_to_table(
        tmp_path,
        "portfolios",
        [(portfolio_id, "", "ZMKT0", None, None, None) for portfolio_id in (1, 2)],
    )
    with task_limits(spark, membersPerBlock=block_size):
        actual = collect(
            allocation.prune_redundant_holdings(spark, str(tmp_path), risk_aversion=9.0)
        )
    full_portfolio, subset_portfolio = (
        actual.query(f"portfolio_id == {portfolio_id}").set_index("symbol")
        for portfolio_id in (1, 2)
    )
    assert (
        full_portfolio["replaced_by"].dropna().to_dict() == {"E": "ZMKT0", "C": "D"}
        and subset_portfolio["kept"].all()
    )
    np.testing.assert_allclose(
        full_portfolio["pruned_weight"][subset_portfolio.index],
        subset_portfolio["full_weight"],
        atol=1e-9,
    )
