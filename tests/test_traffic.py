"""Jobs on tables too large to broadcast avoid unnecessary shuffles of large rows."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, collect
from tests.running import task_limits
from tickfold.operators import market, risk
from tickfold.operators.allocation import optimise_weights
from tickfold.operators.panel import Panel
from tickfold.operators.problems import EstimationSettings, Objective
from tickfold.plans.risk import shrunk_covariance
from tickfold.runtime import create_local_df, materialize, scratch_scope
from tickfold.sources.store import StoredTable

DAYS = [date(2021, 1, 1) + timedelta(days) for days in range(1000)]
# Size of the daily returns for twenty portfolios of six members and one of twelve.
SERIES_BYTES = 132 * len(DAYS) * 8


@pytest.fixture
def panel(spark):
    returns = np.random.default_rng(0).normal(scale=0.01, size=(12, len(DAYS)))
    histories = [
        (f"S{i}", DAYS[0], series.tolist()) for i, series in enumerate(returns)
    ]
    histories = create_local_df(
        spark, histories, "symbol string, first_ts date, ret array<double>"
    )
    members = [
        (i, f"S{(i + j) % 12}", j == 0)
        for i in range(21)
        for j in range(6 if i else 12)
    ]
    members = create_local_df(
        spark, members, "portfolio_id bigint, symbol string, is_benchmark boolean"
    )
    with task_limits(spark, broadcastBytes=0, membersPerBlock=8):
        yield Panel.line_up(
            materialize(members), materialize(histories), ["portfolio_id"], shared=True
        )


def shuffled(df, metric="shuffleBytesWritten"):
    """Execute the DataFrame and sum a metric over all shuffles in its physical plan."""

    def sum_metric(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_metric(plan.plan())
        value = (
            plan.metrics().apply(metric).value() if plan.nodeName() == "Exchange" else 0
        )
        children = plan.children()
        return value + sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def test_shuffles_only_date_range_needed_by_each_group(spark, panel):
    calendars = panel.calendars.withColumn(
        "dates", F.slice("dates", F.expr("int(1 + 45 * portfolio_id)"), 100)
    )
    sliced_panel = Panel.on_calendars(
        panel.members, panel.histories, panel.keys, calendars
    )
    assert 0 < shuffled(sliced_panel.series) < SERIES_BYTES / 2
    with task_limits(spark, broadcastBytes=2**30):
        expected = collect(sliced_panel.with_min_dates(1).rows("ret"))
    assert_same_rows(collect(sliced_panel.rows("ret")), expected, rtol=0, atol=0)


def test_gathered_series_stay_cached_until_scope_exits(spark, panel):
    with scratch_scope(spark):
        gathered = panel.gathered()
        assert (
            shuffled(risk.compute_sample_covariances(gathered.narrow()))
            < SERIES_BYTES / 4
        )
        assert_same_rows(
            collect(risk.compute_sample_covariances(gathered)),
            collect(risk.compute_sample_covariances(panel)),
        )
        assert_same_rows(
            collect(risk.compute_mean_returns(gathered)),
            collect(risk.compute_mean_returns(panel)),
        )
        assert gathered.at_hand[0].storageLevel.useDisk
    assert not gathered.at_hand[0].storageLevel.useDisk


def test_short_windows_use_few_blocks_and_match_single_block_weights(spark, panel):
    def solve(block_size):
        with task_limits(spark, membersPerBlock=block_size):
            windows = market.build_rolling_universes(
                panel.histories,
                market.get_full_calendar(panel.histories)[0],
                [500],
                126,
            )
        return windows.max_blocks, collect(
            optimise_weights(windows, [Objective()], EstimationSettings(shrunk=True))
        )

    (n_blocks, actual), (_, expected) = solve(2), solve(12)
    assert n_blocks == 2
    assert_same_rows(actual, expected, rtol=1e-7)


def test_reduced_groups_reuse_cached_series_even_if_originally_wide(panel):
    members = panel.members.where("symbol < 'S6'")
    means = risk.compute_mean_returns(panel.gathered().reduced_to(members))
    assert shuffled(means) < SERIES_BYTES / 3
    assert_same_rows(
        collect(means), collect(risk.compute_mean_returns(panel.reduced_to(members)))
    )


def test_unchanged_years_are_read_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = StoredTable(session, f"{tmp_path}/table", ["ts"])
    schema = "ts date, value int"
    table.publish(
        create_local_df(session, [(day, 0) for day in (*DAYS, None)], schema),
        in_place=True,
    )
    table.upsert(
        create_local_df(session, [(DAYS[-1], 1)], schema),
        create_local_df(session, [(DAYS[-2], 0)], schema),
    )
    assert dict(table.read().collect()) == dict.fromkeys((*DAYS[:-2], None), 0) | {
        DAYS[-1]: 1
    }
    assert shuffled(table.read(), "shuffleRecordsWritten") < 366


def test_extending_schedule_shuffles_only_dates_in_new_windows(panel):
    estimation = EstimationSettings(shrunk=True, rebalancing=risk.Rebalancing(30, 7))
    narrow = panel.narrow()
    solved_until = F.date_add(F.lit(DAYS[930]), F.expr("int(4 * portfolio_id)"))
    resumed = narrow.with_members(
        narrow.members.withColumn("solved_until", solved_until)
    )
    incremental_df, full_df = (
        optimise_weights(source, [Objective()], estimation)
        for source in (resumed, narrow)
    )
    assert shuffled(incremental_df) < SERIES_BYTES / 2
    assert_same_rows(
        collect(incremental_df),
        collect(full_df.where(F.col("rebalance_ts") > solved_until)),
    )


def test_broadcasts_widely_held_histories_when_full_table_exceeds_limit(spark, panel):
    members = [(i, f"S{j}") for i in range(40) for j in (0, 1, 2, 3, 4 + i % 8)] + [
        (40, "S0"),
        (40, "unknown"),
    ]
    members = materialize(
        create_local_df(spark, members, "portfolio_id bigint, symbol string")
    )

    def align_with_broadcast_limit(limit):
        with task_limits(spark, broadcastBytes=limit):
            aligned = Panel.line_up(members, panel.histories, panel.keys, shared=False)
            return shuffled(aligned.series), collect(aligned.rows("ret"))

    (n_bytes, actual), (baseline_bytes, expected) = align_with_broadcast_limit(
        40 * len(DAYS)
    ), align_with_broadcast_limit(0)
    assert n_bytes < baseline_bytes / 2
    assert_same_rows(actual, expected, rtol=0, atol=0)
