"""Jobs that optimise each portfolio's weights once over a full period.

Unless a job says otherwise, ``mu`` and ``S`` are the annualised means and sample covariance of the
portfolio's panel. A portfolio that cannot be solved keeps its rows, with null weights and a
``status``: 'no_data' (fewer than two panel dates), 'infeasible' (the bounds exclude a sum of 1) or
'singular' (``S`` does not determine unique weights).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import deviation, finite_or_null
from tickfold.functions.performance import SESSIONS_PER_YEAR
from tickfold.operators import risk
from tickfold.operators.allocation import add_missing_members, optimise_weights
from tickfold.operators.panel import PORTFOLIO_KEYS, Panel, build_inner_panel
from tickfold.operators.problems import EstimationSettings, Objective
from tickfold.operators.pruning import prune_members
from tickfold.plans.risk import (
    HIGH_CORRELATION,
    OWN_SHARE,
    read_benchmarked_panel,
    read_outer_panel,
    read_portfolio_panel,
)
from tickfold.runtime import materialize, materialize_step
from tickfold.sources.bars import read_bars
from tickfold.sources.portfolios import read_members
from tickfold.sources.store import Outputs
from tickfold.sources.tables import read_table

__all__ = [
    "efficient_frontier_study",
    "efficient_frontier_weights",
    "exchange_sleeve_weights",
    "mandate_optimal_weights",
    "mean_variance_long_short",
    "min_variance_long_only",
    "min_variance_weights",
    "prune_redundant_holdings",
    "shrunk_allocation_study",
]

# The frontier's default grid: fifty evenly spaced risk aversions from 0 to 5.
FRONTIER_GRID = tuple(5 * step / 49 for step in range(50))

_NONSINGULAR_ESTIMATION = EstimationSettings(refuse_singular=True)
# Reference portfolios to compare with the frontier, keyed by output table name.
_REFERENCE_OBJECTIVES = {
    "min_variance_weights": Objective.long_short(),
    "min_variance_long_only": Objective(),
    "long_short_weights": Objective.long_short(0.5),
}


def min_variance_weights(
    spark: SparkSession, data_dir: str, *, period: str = "1y", as_of: date | None = None
) -> DataFrame:
    """Return each portfolio's minimum-variance weights, allowing short positions."""
    return _solve_unique_optimum(
        read_portfolio_panel(spark, data_dir, period, as_of),
        Objective.long_short(),
        "volatility",
    )


def min_variance_long_only(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    min_weight: float = 0.0,
    max_weight: float = 1.0,
) -> DataFrame:
    """Return each portfolio's bounded minimum-variance weights, long-only by default."""
    objective = Objective(None, min_weight, max_weight)
    return _solve_unique_optimum(
        read_portfolio_panel(spark, data_dir, period, as_of), objective, "volatility"
    )


def mean_variance_long_short(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    risk_aversion: float = 0.5,
) -> DataFrame:
    """Return each portfolio's unbounded weights that maximise ``w'mu - risk_aversion * w'Sw``."""
    panel = read_portfolio_panel(spark, data_dir, period, as_of)
    return _solve_unique_optimum(
        panel, Objective.long_short(risk_aversion), "exp_return", "volatility"
    )


def mandate_optimal_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each portfolio's optimal weights under its owner's risk aversion and bounds.

    A null risk aversion selects minimum variance, and null bounds default to 0 and 1. A non-finite
    setting or a negative risk aversion gives the status 'bad_settings'. Writes the result to
    ``weights`` and the portfolios that could not be solved to ``unsolved_portfolios``.
    """
    setting_columns = ("risk_aversion", "min_weight", "max_weight")
    has_non_finite = F.exists(
        F.array(*setting_columns),
        lambda value: value.isNotNull() & finite_or_null(value).isNull(),
    )
    mandates = read_table(spark, data_dir, "portfolios").select(
        "portfolio_id",
        *setting_columns,
        (has_non_finite | F.coalesce(F.col("risk_aversion") < 0, F.lit(False))).alias(
            "bad_settings"
        ),
    )
    members = read_members(spark, data_dir).join(mandates, "portfolio_id")
    panel = build_inner_panel(members, read_bars(spark, data_dir, period, as_of))
    bounds = F.coalesce("min_weight", F.lit(0.0)), F.coalesce("max_weight", F.lit(1.0))
    valid_panel = panel.with_members(panel.members.where(~F.col("bad_settings")))
    solutions = optimise_weights(
        valid_panel,
        [Objective(F.col("risk_aversion"), *bounds)],
        _NONSINGULAR_ESTIMATION,
    )
    status = (
        F.when(F.col("bad_settings"), "bad_settings")
        .otherwise(F.col("status"))
        .alias("status")
    )

    outputs = Outputs(spark, out_dir)
    weights = add_missing_members(panel, solutions).select(
        "portfolio_id", "symbol", status, "weight"
    )
    weights = outputs.write("weights", weights)
    outputs.write(
        "unsolved_portfolios",
        weights.where("status != 'ok'").select("portfolio_id", "status").distinct(),
    )
    return weights


def exchange_sleeve_weights(
    spark: SparkSession, data_dir: str, *, period: str = "1y", as_of: date | None = None
) -> DataFrame:
    """Return long-only minimum-variance weights for each sleeve (a portfolio's members on one exchange).

    Each sleeve has its own calendar, so one exchange's holidays do not remove dates from other sleeves.
    Members without a known exchange are excluded.
    """
    exchanges = (
        read_table(spark, data_dir, "instruments")
        .select("symbol", "exchange_code")
        .dropna()
    )
    sleeve_keys = ["portfolio_id", "exchange_code"]
    members = read_members(spark, data_dir).join(exchanges, "symbol")
    panel = build_inner_panel(
        members, read_bars(spark, data_dir, period, as_of), sleeve_keys
    )
    date_counts = panel.calendars.select(
        *sleeve_keys, F.size("dates").cast("bigint").alias("n_dates")
    )
    weights = _solve_unique_optimum(panel, Objective(), "exchange_code").join(
        date_counts, sleeve_keys
    )
    return weights.select(
        "portfolio_id", "symbol", "exchange_code", "n_dates", "status", "weight"
    )


def efficient_frontier_study(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    risk_aversions: Sequence[float] = FRONTIER_GRID,
    min_weight: float = 0.0,
    max_weight: float = 0.5,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute each portfolio's bounded efficient frontier: expected return and volatility per risk aversion.

    A singular ``S`` is allowed, as both values are still uniquely determined. Writes
    ``frontier`` and these tables for comparison: ``correlations``, ``redundant_pairs``,
    ``min_variance_weights``, ``min_variance_long_only`` and ``long_short_weights``.
    """
    objectives = [
        Objective(aversion, min_weight, max_weight) for aversion in risk_aversions
    ]
    outer_panel = read_outer_panel(spark, data_dir, period, as_of).gathered()
    panel = outer_panel.on_shared_dates().gathered()
    reference_weights = materialize(
        optimise_weights(
            panel,
            list(_REFERENCE_OBJECTIVES.values()),
            _NONSINGULAR_ESTIMATION,
            SESSIONS_PER_YEAR,
        )
    )
    columns = ["portfolio_id", "symbol", "status", "weight", "exp_return", "volatility"]
    return Outputs(spark, out_dir).write_all(
        frontier=_compute_frontier(panel, objectives),
        correlations=risk.pairwise_correlations(outer_panel),
        redundant_pairs=risk.redundant_pairs(outer_panel, HIGH_CORRELATION),
        **{
            name: add_missing_members(
                panel, reference_weights.where(F.col("objective") == index)
            ).select(columns)
            for index, name in enumerate(_REFERENCE_OBJECTIVES)
        },
    )["frontier"]


def efficient_frontier_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    risk_aversions: Sequence[float] = FRONTIER_GRID,
    min_weight: float = 0.0,
    max_weight: float = 0.5,
) -> DataFrame:
    """Return the portfolio weights at each point of the efficient frontier.

    Zero-weight members and unsolved portfolios are omitted. Tied optima resolve to the minimum-norm
    solution, except at a risk aversion of 0, where equal means favour the symbol that sorts first.
    """
    objectives = [
        Objective(aversion, min_weight, max_weight) for aversion in risk_aversions
    ]
    weights = optimise_weights(
        read_portfolio_panel(spark, data_dir, period, as_of),
        objectives,
        EstimationSettings(),
    )
    aversion = F.get(F.lit([float(value) for value in risk_aversions]), "objective")
    return weights.where(F.col("weight") != 0).select(
        "portfolio_id",
        F.col("objective").alias("grid_index"),
        aversion.alias("risk_aversion"),
        "symbol",
        "weight",
    )


def shrunk_allocation_study(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "5y",
    as_of: date | None = None,
    shrink: float = OWN_SHARE,
    risk_aversion: float | None = 1.0,
    min_weight: float = 0.0,
    max_weight: float = 1.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Return optimal weights from daily shrinkage estimates, ranked in ascending order.

    ``S`` is the Ledoit-Wolf covariance and ``mu`` blends each member's mean, weighted by ``shrink``,
    with the benchmark's. Portfolios need their benchmark as a member and at least three panel dates.
    Writes ``weights``, ``means``, ``sample_covariance``, ``shrunk_covariance``,
    ``conditioning`` and ``correlated_pairs``.
    """
    objective = Objective(risk_aversion, min_weight, max_weight).with_shrunk_means(
        shrink
    )
    outputs = Outputs(spark, out_dir)
    panel = (
        read_benchmarked_panel(spark, data_dir, period, as_of, required=True)
        .with_min_dates(3)
        .gathered()
    )
    means = risk.with_shrunk_means(
        risk.compute_mean_returns(panel), PORTFOLIO_KEYS, shrink
    )
    stored = outputs.write_all(
        means=means.select(
            "portfolio_id",
            "symbol",
            "mean_return",
            F.col("shrunk_to_benchmark").alias("shrunk_mean"),
        ),
        sample_covariance=risk.compute_sample_covariances(panel).drop("mean_a"),
        conditioning=risk.compute_covariance_diagnostics(panel),
        correlated_pairs=risk.correlated_pairs(panel, HIGH_CORRELATION),
    )
    solutions = optimise_weights(
        panel, [objective], EstimationSettings(shrunk=True)
    ).select("portfolio_id", "symbol", "weight")
    weights = (
        stored["means"].drop("mean_return").join(solutions, ["portfolio_id", "symbol"])
    )
    return outputs.write_all(
        weights=panel.with_rank(
            weights, [F.round("weight", 4), "symbol"], "weight_rank"
        ),
        shrunk_covariance=risk.compute_shrunk_covariances(
            panel, stored["conditioning"]
        ),
    )["weights"]


def prune_redundant_holdings(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "5y",
    as_of: date | None = None,
    threshold: float = HIGH_CORRELATION,
    shrink: float = OWN_SHARE,
    risk_aversion: float | None = 1.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Drop highly correlated holdings, and compare optimal weights and volatility before and after.

    Portfolios, estimates and objective match :func:`shrunk_allocation_study`. The benchmark is processed
    first, then the other members in list order. A member is dropped if its correlation with a retained
    member is at least ``threshold``; ``replaced_by`` names the first match. Retained members are re-estimated
    and re-optimised on the same dates. Volatility is the annualised sample standard deviation of daily
    portfolio returns. Writes ``comparison`` and ``pruned_lists`` (retained members with their new weights).
    """
    objective = Objective(risk_aversion).with_shrunk_means(shrink)
    member_keys = ["portfolio_id", "symbol"]
    panel = (
        read_benchmarked_panel(spark, data_dir, period, as_of, required=True)
        .with_min_dates(3)
        .gathered()
    )
    members = materialize_step(
        prune_members(
            panel, threshold, [F.desc("is_benchmark"), "list_place", "symbol"]
        )
    )
    panels = {"full": panel, "pruned": panel.reduced_to(members.where("kept"))}
    for name, holdings_panel in panels.items():
        solutions = optimise_weights(
            holdings_panel, [objective], EstimationSettings(shrunk=True)
        )
        members = members.join(
            solutions.select(*member_keys, F.col("weight").alias(f"{name}_weight")),
            member_keys,
            "left",
        )
    members = materialize_step(
        members.withColumn("pruned_weight", F.expr("if(kept, pruned_weight, 0)"))
    )

    holdings_panel = panel.with_members(
        members.where("full_weight > 0 OR pruned_weight > 0")
    )
    return_aggs = [F.expr(f"sum({name}_weight * ret) {name}") for name in panels]
    daily_returns = holdings_panel.by_group(
        lambda groups: groups.rows("ret")
        .groupBy("portfolio_id", "ts")
        .agg(*return_aggs)
    )
    volatility_aggs = (
        (SESSIONS_PER_YEAR**0.5 * deviation(name, sample=True)).alias(
            f"{name}_volatility"
        )
        for name in panels
    )
    volatilities = daily_returns.groupBy("portfolio_id").agg(*volatility_aggs)
    return Outputs(spark, out_dir).write_all(
        comparison=members.drop("list_place", "is_benchmark").join(
            volatilities, "portfolio_id", "left"
        ),
        pruned_lists=members.where("kept").select(
            *member_keys, "list_place", F.col("pruned_weight").alias("weight")
        ),
    )["comparison"]


def _solve_unique_optimum(
    panel: Panel, objective: Objective, *extra_columns: str
) -> DataFrame:
    weights = optimise_weights(
        panel, [objective], _NONSINGULAR_ESTIMATION, SESSIONS_PER_YEAR
    )
    return add_missing_members(panel, weights).select(
        "portfolio_id", "symbol", "status", "weight", *extra_columns
    )


def _compute_frontier(panel: Panel, objectives: Sequence[Objective]) -> DataFrame:
    points = (
        optimise_weights(panel, objectives, EstimationSettings(), SESSIONS_PER_YEAR)
        .select(
            "portfolio_id",
            F.col("objective").alias("grid_index"),
            "status",
            "exp_return",
            "volatility",
        )
        .distinct()
    )
    aversions = F.lit([float(objective.risk_aversion) for objective in objectives])
    grid = panel.calendars.select(
        "portfolio_id", F.posexplode(aversions).alias("grid_index", "risk_aversion")
    )
    return grid.join(points, ["portfolio_id", "grid_index"], "left").fillna(
        {"status": "no_data"}
    )
