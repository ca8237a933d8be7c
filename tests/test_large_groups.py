"""Tests that the distributed code paths for large groups match the single-task results."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.frames import assert_same_rows, collect, run_sql
from tests.running import JobResults, task_limits
from tickfold.operators.allocation import optimise_weights
from tickfold.operators.neighbours import find_nearest_neighbours
from tickfold.operators.passes import FAN_IN, sum_over_partitions
from tickfold.operators.problems import EstimationSettings, Objective
from tickfold.operators.skew import salted_join, with_rank
from tickfold.plans import market, market_sql, risk
from tickfold.runtime import create_local_df, task_count


def test_blockwise_results_match_with_more_members_than_dates_and_more_blocks_than_fan_in(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    sessions = made_up.SESSIONS[-12:]
    factor = rng.normal(0, 0.02, 12)
    symbols = [f"S{i}" for i in range(3 * FAN_IN)]
    bars = (
        bar
        for symbol in symbols
        for bar in made_up.make_bars_from_returns(
            symbol, sessions, factor + rng.normal(0, 0.02, 12)
        )
    )
    made_up.append_to_table(tmp_path, "daily_bars", bars)
    made_up.append_to_table(
        tmp_path, "portfolio_members", [(1, symbol, 1) for symbol in symbols]
    )
    jobs = (
        partial(market.market_min_variance, benchmark="S0"),
        partial(risk.rolling_risk_windows, lookback=6, frequency=2),
        risk.covariance_conditioning,
    )
    expected = JobResults(spark, str(tmp_path), jobs)
    with task_limits(spark, membersPerBlock=2):
        blockwise = JobResults(spark, str(tmp_path), jobs)
    for job in jobs:
        assert expected[job].iloc[:, -1].notna().any()
        assert_same_rows(blockwise[job], expected[job], atol=1e-9)


@pytest.mark.parametrize("block_size", [2, 512])
def test_mean_return_ties_are_broken_by_symbol_at_zero_risk_aversion(
    spark, tmp_path, block_size
):
    closes = {
        "BEST": (1, 4, 8),
        "TIE1": (4, 8, 4),
        "TIE2": (4, 2, 4),
        "WORST": (8, 4, 1),
    }
    bars = (
        made_up.bar(symbol, *day)
        for symbol, prices in closes.items()
        for day in zip(made_up.SESSIONS[-3:], prices)
    )
    made_up.append_to_table(tmp_path, "daily_bars", bars)
    made_up.append_to_table(
        tmp_path, "portfolio_members", [(1, symbol, 1) for symbol in closes]
    )
    with task_limits(spark, membersPerBlock=block_size):
        panel = risk.read_portfolio_panel(spark, str(tmp_path), "1y", None)
        actual = collect(
            optimise_weights(panel, [Objective(0.0, 0.0, 0.5)], EstimationSettings())
        ).set_index("symbol")
    assert actual["weight"].to_dict() == {
        "BEST": 0.5,
        "TIE1": 0.5,
        "TIE2": 0,
        "WORST": 0,
    }
    np.testing.assert_allclose(
        actual[["exp_return", "volatility"]], [[1.125, 1.75 / np.sqrt(2)]] * 4
    )


def test_pruned_pair_search_matches_exhaustive_search_with_missing_bars(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    sessions = np.array(made_up.SESSIONS[-200:])
    sector_returns = rng.normal(0, 0.02, (6, 200))
    bars = []
    for i in range(90):
        history = made_up.make_bars_from_returns(
            f"S{i}", sessions, sector_returns[i % 6] + rng.normal(0, 0.01, 200)
        )
        bars += [bar for bar in history[i % 5 * 15 :] if rng.random() > 0.02]
    made_up.append_to_table(tmp_path, "daily_bars", bars)
    actual = collect(market.market_correlated_pairs(spark, str(tmp_path)))
    assert len(actual) > 20
    assert_same_rows(actual, run_sql(str(tmp_path), market_sql.CORRELATED_PAIRS))


def test_large_group_does_not_reduce_parallelism_of_small_groups(spark, odd_dir):
    with task_limits(spark, membersPerBlock=4):
        series_df = (
            risk.read_portfolio_panel(spark, odd_dir, "1y", None).narrow().series
        )
    assert series_df.rdd.getNumPartitions() == task_count(spark)


def test_salted_join_handles_hot_key(spark):
    requests = spark.range(900).select(
        "id", F.when(F.col("id") < 600, 0).otherwise(F.col("id")).alias("key")
    )
    payloads = create_local_df(
        spark,
        [(0, "hot"), (700, "rare"), (5000, "unwanted")],
        "key bigint, payload string",
    )
    with task_limits(spark, requestsPerLane=50):
        joined = collect(salted_join(requests, payloads, ["key"], ["id"], "left"))
    assert sorted(joined["id"]) == list(range(900))
    assert joined["payload"].value_counts().to_dict() == {"hot": 600, "rare": 1}


def test_group_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(3000).select(
        "id",
        F.least(F.col("id") % 7, F.lit(2)).alias("key"),
        F.hash("id").alias("value"),
    )
    ranked = collect(
        with_rank(df, ["key"], [F.desc("value"), "id"], "rank")
    ).sort_values("id")
    assert (
        ranked["rank"] == ranked.groupby("key")["value"].rank("first", ascending=False)
    ).all()


def test_sums_over_more_partitions_than_fan_in(spark):
    def count_and_sum(batches, _):
        for batch in batches:
            yield 0, np.array([len(batch), batch["id"].to_numpy().sum()])

    totals = sum_over_partitions(
        spark.range(100, numPartitions=FAN_IN + 3), FAN_IN + 3, count_and_sum, None
    )
    assert totals[0].tolist() == [100, 4950]


def test_approximate_neighbour_search_has_high_recall(spark):
    rng = np.random.default_rng(3)
    returns = rng.normal(size=(30, 60))[rng.integers(30, size=900)] + rng.normal(
        size=(900, 60)
    )
    returns[600:] = returns[0]
    df = create_local_df(
        spark, enumerate(returns.tolist()), "number int, ret array<double>"
    )
    with task_limits(spark, symbolsPerTile=128):
        actual = collect(
            find_nearest_neighbours(
                df.select(F.col("number").cast("string").alias("symbol"), "ret"), 5
            )
        )
    symbol = actual["symbol"].astype(int)
    substitute = actual["substitute"].astype(int)
    correlations = np.corrcoef(returns) - 3 * np.eye(900)
    assert len(set(zip(symbol, substitute))) == len(actual) == 5 * 900
    np.testing.assert_allclose(actual["correlation"], correlations[symbol, substitute])
    assert (
        actual["correlation"] >= np.sort(correlations)[symbol, -5] - 1e-9
    ).mean() > 0.95
