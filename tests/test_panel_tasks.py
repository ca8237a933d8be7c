"""Test that the task count for many small portfolios scales with daily rows, not just series size in bytes."""

from tests.test_traffic import DAYS
from tickfold.operators.panel import Panel
from tickfold.runtime import create_local_df


def make_single_symbol_panel(spark, n_portfolios):
    histories = create_local_df(
        spark,
        [("A", DAYS[0], [0.01] * 1000)],
        "symbol string, first_ts date, ret array<double>",
    )
    members = spark.range(n_portfolios).selectExpr(
        "id AS portfolio_id", "'A' AS symbol", "true AS is_benchmark"
    )
    return Panel.line_up(members, histories, ["portfolio_id"], shared=True)


def test_task_count_scales_with_total_portfolio_dates(spark):
    assert make_single_symbol_panel(spark, 3000).n_tasks >= 12
