"""Jobs that align each portfolio's members by date and estimate their returns, risk and correlations.

A portfolio's panel covers the dates on which all its distinct members have a return.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.performance import SESSIONS_PER_YEAR
from tickfold.operators import risk
from tickfold.operators.panel import (
    PORTFOLIO_KEYS,
    Panel,
    build_outer_panel,
    build_inner_panel,
)
from tickfold.operators.risk import Rebalancing
from tickfold.sources.bars import read_bars
from tickfold.sources.portfolios import read_benchmarked_members, read_members

__all__ = [
    "aligned_return_panel",
    "annualized_moments",
    "close_panel_outer",
    "correlated_pairs",
    "covariance_conditioning",
    "expected_returns",
    "pairwise_correlations",
    "redundant_pairs",
    "rolling_risk_windows",
    "shrunk_covariance",
]

# Holdings that correlate at this level add little diversification.
HIGH_CORRELATION = 0.8
# Weight of a member's sample mean in the shrinkage estimate; historical means are weak predictors of future ones.
OWN_SHARE = 0.3


def read_portfolio_panel(
    spark: SparkSession, data_dir: str, period: str, as_of: date | None
) -> Panel:
    """Read the return panel for every portfolio with at least one member."""
    return build_inner_panel(
        read_members(spark, data_dir), read_bars(spark, data_dir, period, as_of)
    )


def read_outer_panel(
    spark: SparkSession, data_dir: str, period: str, as_of: date | None
) -> Panel:
    """Read each portfolio's closes and returns for all dates on which any member has a bar."""
    return build_outer_panel(
        read_members(spark, data_dir), read_bars(spark, data_dir, period, as_of)
    )


def read_benchmarked_panel(
    spark: SparkSession,
    data_dir: str,
    period: str,
    as_of: date | None,
    required: bool = False,
) -> Panel:
    """Read the panel with benchmarks flagged; if ``required``, keep only portfolios that hold their benchmark."""
    members = read_benchmarked_members(spark, data_dir, required)
    return build_inner_panel(members, read_bars(spark, data_dir, period, as_of))


def close_panel_outer(
    spark: SparkSession, data_dir: str, *, period: str = "1y", as_of: date | None = None
) -> DataFrame:
    """Return each member's close and return for every date on which any member traded, leaving gaps null."""
    panel = read_outer_panel(spark, data_dir, period, as_of)
    return panel.rows("close_price", "ret").select(
        "portfolio_id", "ts", "symbol", "close_price", "ret"
    )


def aligned_return_panel(
    spark: SparkSession, data_dir: str, *, period: str = "5y", as_of: date | None = None
) -> DataFrame:
    """Align member returns to the panel dates. A portfolio with any unknown ticker produces no rows."""
    panel = read_portfolio_panel(spark, data_dir, period, as_of)
    return panel.rows("ret").select("portfolio_id", "ts", "symbol", "date_index", "ret")


def expected_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "5y",
    as_of: date | None = None,
    shrink: float = OWN_SHARE,
) -> DataFrame:
    """Compute each member's mean daily return, its ascending rank and two shrinkage estimates.

    ``shrink`` is the weight of the member's sample mean when shrinking towards the benchmark or grand mean.
    """
    panel = read_benchmarked_panel(spark, data_dir, period, as_of)
    means = risk.with_shrunk_means(
        risk.compute_mean_returns(panel), PORTFOLIO_KEYS, shrink
    )
    return panel.with_rank(
        means, [F.round("mean_return", 12), "symbol"], "mean_rank"
    ).select(
        "portfolio_id",
        "symbol",
        "n_dates",
        "mean_return",
        "shrunk_to_benchmark",
        "shrunk_to_grand_mean",
        "mean_rank",
    )


def annualized_moments(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    periods_per_year: int = SESSIONS_PER_YEAR,
) -> DataFrame:
    """Compute each portfolio's daily and annualised sample covariance matrices and annualised member means."""
    return risk.compute_sample_covariances(
        read_portfolio_panel(spark, data_dir, period, as_of)
    ).select(
        "portfolio_id",
        "symbol_a",
        "symbol_b",
        "n_dates",
        F.col("covariance").alias("daily_covariance"),
        (periods_per_year * F.col("covariance")).alias("annual_covariance"),
        (periods_per_year * F.col("mean_a")).alias("annual_mean_a"),
    )


def pairwise_correlations(
    spark: SparkSession, data_dir: str, *, period: str = "1y", as_of: date | None = None
) -> DataFrame:
    """Compute each portfolio's close and return correlation matrices using pairwise-complete observations."""
    return risk.pairwise_correlations(read_outer_panel(spark, data_dir, period, as_of))


def shrunk_covariance(
    spark: SparkSession, data_dir: str, *, period: str = "5y", as_of: date | None = None
) -> DataFrame:
    """Compute each portfolio's daily Ledoit-Wolf covariance matrix and the corresponding correlations."""
    panel = read_portfolio_panel(spark, data_dir, period, as_of).gathered()
    return risk.compute_shrunk_covariances(
        panel, risk.compute_covariance_diagnostics(panel)
    )


def covariance_conditioning(
    spark: SparkSession, data_dir: str, *, period: str = "5y", as_of: date | None = None
) -> DataFrame:
    """Compute the condition number of each portfolio's covariance before and after shrinkage; null if singular."""
    return risk.compute_covariance_diagnostics(
        read_portfolio_panel(spark, data_dir, period, as_of)
    ).drop("shrinkage", "ridge")


def correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "5y",
    as_of: date | None = None,
    threshold: float = HIGH_CORRELATION,
) -> DataFrame:
    """Find unique pairs of holdings with panel return correlation >= ``threshold``, each in member list order."""
    return risk.correlated_pairs(
        read_portfolio_panel(spark, data_dir, period, as_of), threshold
    )


def redundant_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    threshold: float = HIGH_CORRELATION,
) -> DataFrame:
    """Rank pairs of holdings with ``threshold`` < correlation < 1, highest first, including both (a, b) and (b, a)."""
    return risk.redundant_pairs(
        read_outer_panel(spark, data_dir, period, as_of), threshold
    )


def rolling_risk_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "5y",
    as_of: date | None = None,
    lookback: int = 126,
    frequency: int = 21,
) -> DataFrame:
    """Estimate shrinkage intensity and equal-weight volatility for each portfolio's rebalance windows."""
    return risk.compute_rolling_risk(
        read_portfolio_panel(spark, data_dir, period, as_of),
        Rebalancing(lookback, frequency),
    )
