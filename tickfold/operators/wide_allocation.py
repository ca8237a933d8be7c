"""Distributed portfolio optimization for groups too large for one task, such as the whole market.

No covariance matrix is built. There is one dual variable (price) per date (see
:mod:`tickfold.kernels.dual`), so problem size is bounded by the calendar regardless of member count.
In each iteration, the member blocks compute partial sums that are used to update the dual variables.
Each search's solver state is one row of a DataFrame, which is materialized after every iteration.
Problems with no risk term skip the solver and only require ranking the members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.kernels.dual import AssetBlock, DualSolver
from tickfold.operators.grouped import (
    Columns,
    Group,
    apply_per_cogroup,
    apply_per_group,
    matrix_to_arrow,
)
from tickfold.operators.panel import Panel, to_date_matrix
from tickfold.operators.passes import sum_vectors
from tickfold.operators.problems import (
    OBJECTIVE_FIELDS,
    SOLUTION_COLUMNS,
    EstimationSettings,
    build_problems,
)
from tickfold.operators.risk import condense_returns
from tickfold.operators.skew import with_rank
from tickfold.runtime import (
    cached,
    core_count,
    materialize,
    materialize_step,
    replace_step,
    task_count,
)

# Most searches converge in 5 to 30 iterations. The job fails if any exceeds this limit.
MAX_STEPS = 500
_MIN_SEARCHES_PER_REPLICA = 4

# Schema of a search, excluding its key columns: the group keys, ``stop`` and ``objective``.
_PROBLEM_COLUMNS = (
    "rebalance_ts date, status string, n_members bigint, n_blocks int, length int, scale double, ridge double, "
    "risky boolean, risk_factor double, reward_factor double, min_weight double, max_weight double"
)
_PROGRESS_COLUMNS = "prices array<double>, move array<double>, softness double, done boolean, exp_return double, variance double"


def solve_wide(
    panel: Panel, n_blocks: int, estimation: EstimationSettings
) -> DataFrame:
    """Return one row per problem and member, with its ``mean_return`` and ``weight`` and the portfolio's moments.

    If ``n_blocks`` is too low to use all cores, each block is replicated and its searches are split across replicas.
    """
    spark = panel.members.sparkSession
    with ExitStack() as caches:
        series = caches.enter_context(cached(panel.series)).drop(
            "dates", *OBJECTIVE_FIELDS
        )
        searches = materialize_step(_init_searches(panel, estimation))
        is_linear = (
            (F.col("status") == "ok")
            & (F.col("risk_factor") == 0)
            & (F.col("reward_factor") > 0)
        )
        n_active, n_linear = searches.agg(
            F.count_if(~F.col("done") & ~is_linear), F.count_if(is_linear)
        ).first()
        linear_problems, searches = searches.where(is_linear), searches.where(
            ~is_linear
        )
        n_replicas = max(
            1,
            min(
                2 * core_count(spark) // n_blocks, n_active // _MIN_SEARCHES_PER_REPLICA
            ),
        )
        if n_replicas > 1:
            replicated_df = series.withColumn(
                "lane", F.explode(F.lit(list(range(n_replicas))))
            )
            series = caches.enter_context(
                cached(
                    replicated_df.repartition(task_count(spark), *panel.blocks, "lane")
                )
            )
        blocks = _ReplicatedBlocks(panel, series, n_replicas)
        steps = 0
        while not searches.where(~F.col("done")).isEmpty():
            if (steps := steps + 1) > MAX_STEPS:
                raise RuntimeError(
                    "the weights of a large group did not settle within the step limit"
                )
            searches = replace_step(searches, _advance_searches(blocks, searches))
        solutions_df = blocks.apply(searches, _build_solution, SOLUTION_COLUMNS).drop(
            "block"
        )
        if n_linear:
            solutions_df = solutions_df.union(
                _allocate_greedily(blocks, linear_problems).select(solutions_df.columns)
            )
        return materialize(solutions_df)


class _ReplicatedBlocks(NamedTuple):
    """A panel's cached series, replicated ``lanes`` times."""

    panel: Panel
    series: DataFrame
    lanes: int

    def apply(
        self, searches: DataFrame, compute: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Apply ``compute`` to every pair of block and search in a group, producing the columns in ``schema``."""

        def process_block(members: Group, search_rows: Group) -> Iterator[Columns]:
            if len(members):
                returns = to_date_matrix(members)
                views = to_date_matrix(members, "view") if "view" in members else None
                for row in search_rows.slices(1):
                    search = _search_from_row(row)
                    yield compute(row, search, search.block(returns, views), members)

        replica_id = (
            F.pmod(F.xxhash64("stop", "objective"), F.lit(self.lanes))
            .cast("int")
            .alias("lane")
        )
        requests = searches.select(
            "*",
            replica_id,
            F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"),
        )
        keys = [*self.panel.blocks, "lane"] if self.lanes > 1 else self.panel.blocks
        return apply_per_cogroup(
            self.series, requests, keys, "symbol", process_block, schema
        ).drop("lane")


def _init_searches(panel: Panel, estimation: EstimationSettings) -> DataFrame:
    """Initialize one search per group, window and objective, with dual variables that give equal weights."""

    def build_problem_rows(members: Group) -> Iterator[Columns]:
        for problems in build_problems(members, estimation):
            yield {
                "stop": problems.stop[:, None],
                "objective": np.arange(len(problems.lower)),
                "rebalance_ts": problems.rebalance_ts[:, None],
                "status": problems.status,
                "n_members": members.first("n_members"),
                "n_blocks": members.first("n_blocks"),
                "length": problems.risk.x.shape[1],
                "scale": problems.risk.scale[:, None],
                "ridge": problems.risk.ridge[:, None],
                "risky": problems.risk.mean_variance()[:, None] > 0,
                "risk_factor": problems.risk_factor,
                "reward_factor": problems.reward_factor,
                "min_weight": problems.lower,
                "max_weight": problems.upper,
            }

    condensed_df = condense_returns(panel, [*OBJECTIVE_FIELDS, "solved_until"])
    return apply_per_group(
        condensed_df,
        panel.keys,
        "symbol",
        build_problem_rows,
        f"stop int, objective int, {_PROBLEM_COLUMNS}",
    ).withColumns(
        {
            "prices": F.array_append(
                F.array_repeat(F.lit(0.0), "length"), -1 / F.col("n_members")
            ),
            "move": F.array_repeat(F.lit(0.0), F.col("length") + 1),
            "softness": F.lit(1.0),
            "done": F.col("status") != "ok",
            "exp_return": F.lit(None).cast("double"),
            "variance": F.lit(None).cast("double"),
        }
    )


def _advance_searches(blocks: _ReplicatedBlocks, searches: DataFrame) -> DataFrame:
    """Run one solver iteration for each unfinished search and return all searches."""

    def compute_partial_sums(
        row: Group, search: DualSolver, block: AssetBlock, _: Group
    ) -> Columns:
        return {
            "stop": row["stop"],
            "objective": row["objective"],
            "vector": matrix_to_arrow(search.sums(block)),
        }

    def update_state(sums: Group, row: Group) -> Iterator[Columns]:
        search = (
            _search_from_row(row).advanced(sums["vector"].sum(axis=0))
            if len(sums)
            else _search_from_row(row)
        )
        previous_state = {name: row[name] for name in row.table.column_names}
        yield previous_state | search._asdict() | {
            "prices": matrix_to_arrow(search.prices),
            "move": matrix_to_arrow(search.move),
        }

    problem_keys = [*blocks.panel.keys, "stop", "objective"]
    active_searches = searches.where(~F.col("done"))
    partial_sums_df = blocks.apply(
        active_searches,
        compute_partial_sums,
        "stop int, objective int, vector array<double>",
    )
    sums_df = sum_vectors(
        partial_sums_df.withColumnRenamed("block", "part"),
        problem_keys,
        blocks.panel.max_blocks,
    )
    return apply_per_cogroup(
        sums_df,
        searches,
        problem_keys,
        "part",
        update_state,
        f"{_PROBLEM_COLUMNS}, {_PROGRESS_COLUMNS}",
    )


def _allocate_greedily(blocks: _ReplicatedBlocks, problems: DataFrame) -> DataFrame:
    """Allocate up to the weight cap by descending mean return, then symbol. With zero variance, ties split equally."""

    def build_member_rows(
        row: Group, _: DualSolver, block: AssetBlock, members: Group
    ) -> Columns:
        member_columns = {
            "symbol": members["symbol"],
            "mean_return": block.means,
            "deviations": matrix_to_arrow(block.x.T),
        }
        return member_columns | {"stop": row["stop"], "objective": row["objective"]}

    problem_keys = [*blocks.panel.keys, "stop", "objective"]
    mean = F.col("mean_return")
    weight = F.col("weight")
    schema = "stop int, objective int, symbol string, mean_return double, deviations array<double>"
    ranked_df = with_rank(
        blocks.apply(problems, build_member_rows, schema),
        problem_keys,
        [mean.desc(), "symbol"],
        "rank",
    )
    lower = F.col("min_weight")
    upper = F.col("max_weight")
    n_members = F.col("n_members")
    greedy_weight = F.greatest(
        F.least(
            lower + (1 - n_members * lower) - (F.col("rank") - 1) * (upper - lower),
            upper,
        ),
        lower,
    )
    weighted_df = ranked_df.join(
        problems.drop("prices", "move", "exp_return", "variance"), problem_keys
    )
    tie_keys = [*problem_keys, "mean_return"]
    weighted_df = weighted_df.join(
        weighted_df.groupBy(tie_keys).agg(F.avg(greedy_weight).alias("shared")),
        tie_keys,
    )
    weighted_df = weighted_df.withColumn(
        "weight", F.when(F.col("risky"), greedy_weight).otherwise(F.col("shared"))
    )
    weighted_df = materialize_step(weighted_df)

    holdings_df = weighted_df.where(weight != 0)
    grouped_by_day = holdings_df.select(
        *problem_keys, "scale", weight, F.posexplode("deviations")
    ).groupBy(*problem_keys, "scale", "pos")
    daily_risk_df = grouped_by_day.agg(
        (F.col("scale") * F.sum(weight * F.col("col")) ** 2).alias("risk")
    ).select(*problem_keys, "risk")
    member_terms_df = holdings_df.select(
        *problem_keys,
        (F.col("ridge") * weight**2).alias("risk"),
        (weight * mean).alias("gain"),
    )
    totals = F.sum("gain").alias("exp_return"), F.sum("risk").alias("variance")
    return weighted_df.join(
        member_terms_df.unionByName(daily_risk_df, allowMissingColumns=True)
        .groupBy(problem_keys)
        .agg(*totals),
        problem_keys,
    )


def _build_solution(
    row: Group, search: DualSolver, block: AssetBlock, members: Group
) -> Columns:
    status_mask = 1.0 if row.first("status") == "ok" else np.nan
    return {name: row[name] for name in ("rebalance_ts", "objective", "status")} | {
        "symbol": members["symbol"],
        "mean_return": block.means,
        "weight": status_mask * search.weights(block),
        "exp_return": status_mask * search.exp_return,
        "variance": status_mask * search.variance,
    }


def _search_from_row(row: Group) -> DualSolver:
    return DualSolver(*map(row.first, DualSolver._fields))
