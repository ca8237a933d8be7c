"""Jobs that treat the whole market as one portfolio."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators import market, pairs
from tickfold.operators.allocation import optimise_weights
from tickfold.operators.backtest import BASELINES
from tickfold.operators.neighbours import find_nearest_neighbours
from tickfold.operators.performance import curve_stats, with_drawdown
from tickfold.operators.pivots import find_market_pairs
from tickfold.operators.problems import EstimationSettings, Objective
from tickfold.operators.risk import Rebalancing
from tickfold.plans.risk import OWN_SHARE
from tickfold.runtime import materialize
from tickfold.sources.bars import read_bars
from tickfold.sources.store import Outputs

__all__ = [
    "approx_closest_substitutes",
    "market_correlated_pairs",
    "market_min_variance",
    "market_rolling_backtest",
]

# The symbol whose sessions define the market's trading calendar.
MARKET_BENCHMARK = "ZMKT0"


def market_min_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    benchmark: str = MARKET_BENCHMARK,
) -> DataFrame:
    """Compute long-short and long-only minimum-variance weights for symbols that trade on every benchmark date.

    Uses the Ledoit-Wolf covariance estimate because symbols outnumber dates. Weights are null if there
    are fewer than three dates or the estimate is still singular.
    """
    histories = market.build_market_histories(read_bars(spark, data_dir, period, as_of))
    panel = market.build_market_panel(
        market.align_to_benchmark(histories, benchmark), histories
    )
    objectives = {
        "weight_long_short": Objective.long_short(),
        "weight_long_only": Objective(),
    }
    estimation = EstimationSettings(shrunk=True, refuse_singular=True)
    weights = optimise_weights(
        panel.with_min_dates(3), list(objectives.values()), estimation
    )
    weight_cols = [
        F.max(F.when(F.col("objective") == index, F.col("weight"))).alias(name)
        for index, name in enumerate(objectives)
    ]
    return panel.members.select("symbol").join(
        weights.groupBy("symbol").agg(*weight_cols), "symbol", "left"
    )


def market_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = MARKET_BENCHMARK,
    period: str = "5y",
    as_of: date | None = None,
    lookback: int = 126,
    frequency: int = 21,
    shrink: float = OWN_SHARE,
    risk_aversion: float | None = 0.5,
    min_weight: float = 0.0,
    max_weight: float = 1.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute daily optimised, equal-weight and benchmark returns, re-optimising every ``frequency`` sessions.

    Each rebalance universe contains every symbol with a return on all ``lookback`` preceding benchmark dates,
    so symbols enter and leave without look-ahead bias. Each allocation except the last is held for one period,
    and missing returns are treated as 0. Writes ``weight_schedule`` (universes and weights), ``strategy_curves``
    and ``statistics``. Rebalances with infeasible bounds are written to ``unsolved_rebalances``; their
    optimised returns are null, and the optimised strategy's equity curve is then omitted.
    """
    objective = Objective(risk_aversion, min_weight, max_weight).with_shrunk_means(
        shrink
    )
    histories = market.build_market_histories(read_bars(spark, data_dir, period, as_of))
    outputs = Outputs(spark, out_dir)
    calendar, n_dates = market.get_benchmark_calendar(histories, benchmark)
    rebalance_indices = Rebalancing(lookback, frequency).positions(n_dates).tolist()
    panel = market.build_rolling_universes(
        histories, calendar, rebalance_indices, lookback
    )
    weights = optimise_weights(panel, [objective], EstimationSettings(shrunk=True))
    rebalance_ts = F.get(calendar, "position").alias("rebalance_ts")
    schedule = outputs.write(
        "weight_schedule",
        weights.select("position", rebalance_ts, "symbol", "status", "weight"),
    )

    holdings = schedule.where(F.col("position") < max(rebalance_indices, default=0))
    holdings = holdings.join(market.align_to_calendar(histories, calendar), "symbol")
    exploded_returns = F.posexplode(
        F.slice("ret", F.col("position") + 1, frequency)
    ).alias("day", "earned")
    ts = F.get(calendar, F.col("position") + F.col("day")).alias("ts")
    ret = F.coalesce("earned", F.lit(0.0))
    strategies = {
        "optimised": F.sum(F.col("weight") * ret),
        "equal_weight": F.avg(ret),
        "benchmark": F.max(F.when(F.col("symbol") == benchmark, ret)),
    }
    aggs = (
        F.count("*").alias("n_symbols"),
        *(expr.alias(name) for name, expr in strategies.items()),
    )
    daily = materialize(
        holdings.select(*schedule.columns, exploded_returns)
        .groupBy(ts, "rebalance_ts")
        .agg(*aggs)
    )

    unsolved = (
        schedule.where(F.col("status") != "ok")
        .select("rebalance_ts", "status")
        .distinct()
    )
    strategy_cols = (
        list(strategies)
        if outputs.write("unsolved_rebalances", unsolved).isEmpty()
        else list(BASELINES)
    )
    curves = with_drawdown(
        daily.unpivot("ts", strategy_cols, "strategy", "ret"), ["strategy"]
    )
    outputs.write(
        "statistics",
        curve_stats(outputs.write("strategy_curves", curves), ["strategy"]),
    )
    return daily.withColumnsRenamed({name: f"{name}_ret" for name in strategies})


def market_correlated_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    threshold: float = 0.8,
    min_dates: int = 126,
) -> DataFrame:
    """Find all symbol pairs with return correlation >= ``threshold`` over at least ``min_dates`` shared dates.

    The search is exact. Each series is sent only to the blocks that a pivot index cannot prune, so pruning
    is most effective when the market clusters into sectors. Without such clusters, the cost is quadratic
    in the number of symbols, and :func:`approx_closest_substitutes` is a cheaper way to find similar ones.
    """
    histories = market.build_market_histories(read_bars(spark, data_dir, period, as_of))
    eligible = histories.where(
        market.has_variance() & (market.count_returns() >= min_dates)
    )
    matches = find_market_pairs(
        market.align_to_calendar(eligible, market.get_full_calendar(eligible)[0]),
        threshold,
        min_dates,
    )
    return pairs.orient_pairs(matches, "symbol").select(
        "symbol_a", "symbol_b", "n_dates", "correlation"
    )


def approx_closest_substitutes(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "1y",
    as_of: date | None = None,
    benchmark: str = MARKET_BENCHMARK,
    count: int = 5,
    recall: float = 0.98,
) -> DataFrame:
    """Find each symbol's approximate nearest neighbours by correlation and report their exact correlations.

    Includes only symbols with non-zero variance and a return on every date the benchmark has one.
    ``recall`` is the target fraction of true neighbours to retrieve.
    """
    series = market.align_to_benchmark(
        market.build_market_histories(read_bars(spark, data_dir, period, as_of)),
        benchmark,
    )
    return find_nearest_neighbours(series.where(market.has_variance()), count, recall)
