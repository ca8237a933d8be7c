"""Test that the pivot index finds every correlated pair and avoids most of the shuffle on sector-clustered data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.running import task_limits
from tickfold.operators.pivots import find_market_pairs, plan_routes
from tickfold.runtime import create_local_df


def generate_sector_returns(n_symbols):
    """Generate heavy-tailed returns for twelve sectors and a few uncorrelated symbols.

    Holidays, missed sessions and dates before a late listing are NaN.
    """
    rng = np.random.default_rng(1)
    symbol_ids = np.arange(n_symbols)
    sector_returns = 0.4 * rng.standard_t(5, 250) + rng.standard_t(5, (12, 250))
    returns = sector_returns[symbol_ids % 12] + rng.uniform(
        0.2, 0.55, (n_symbols, 1)
    ) * rng.standard_t(5, (n_symbols, 250))
    returns[:20] = rng.normal(size=(20, 250))
    holiday_mask = (rng.random((3, 250)) < 0.03)[rng.integers(3, size=n_symbols)]
    listing_offsets = np.where(
        rng.random(n_symbols) < 0.03, rng.integers(100, size=n_symbols), 0
    )
    missing_mask = rng.random(returns.shape) < 0.004
    return np.where(
        holiday_mask | missing_mask | (np.arange(250) < listing_offsets[:, None]),
        np.nan,
        returns,
    )


def to_series_df(spark, returns):
    rows = (
        (str(i), symbol_returns)
        for i, symbol_returns in enumerate(
            np.where(np.isnan(returns), None, returns).tolist()
        )
    )
    return create_local_df(spark, rows, "symbol string, ret array<double>")


def assert_correlated_pairs_match(actual, returns, threshold, min_dates):
    correlations = pd.DataFrame(returns.T).corr(min_periods=min_dates).to_numpy()
    actual = sorted(
        (*sorted(map(int, row[:2])), row.correlation) for row in actual.collect()
    )
    expected_mask = np.triu(correlations >= threshold, 1)
    assert (
        expected_mask.any()
        and [list(row[:2]) for row in actual] == np.argwhere(expected_mask).tolist()
    )
    np.testing.assert_allclose(
        [row[2] for row in actual], correlations[expected_mask], atol=1e-9
    )


def test_pivot_index_prunes_over_half_of_routes_for_sector_data(spark):
    returns = generate_sector_returns(1200)
    with task_limits(spark, symbolsPerTile=50):
        assert_correlated_pairs_match(
            find_market_pairs(to_series_df(spark, returns), 0.8, 126), returns, 0.8, 126
        )
        routes_df = plan_routes(
            to_series_df(spark, returns), 0.8, 126, n_pivots=256, sample_rows=400
        )
    n_planned, n_possible = routes_df.agg(
        F.sum(F.size("hosts")), F.sum(1200 // 50 - 1 - F.col("home"))
    ).first()
    assert n_planned < 0.5 * n_possible


@pytest.mark.parametrize("threshold", [0.8, 0.3, -0.2])
def test_finds_pairs_correlated_only_on_overlapping_dates(spark, threshold):
    returns = generate_sector_returns(240)
    rng = np.random.default_rng(2)
    # Copy other series, then add one outlier or shift half the dates. The original is missing on those dates.
    for i in range(30, 60):
        returns[i] = returns[i + 100]
        dates = rng.integers(250) if i % 2 else slice(120)
        returns[i, dates], returns[i + 100, dates] = 300, np.nan
    returns[200:] = returns[199]
    with task_limits(spark, symbolsPerTile=16):
        assert_correlated_pairs_match(
            find_market_pairs(to_series_df(spark, returns), threshold, 100),
            returns,
            threshold,
            100,
        )
