"""Portfolio weight optimisation for every group of a panel, across any number of objectives and rebalance dates.

A group that fits in one block is solved in a single task, with all its windows and objectives in one batch.
Larger groups are handled by :mod:`tickfold.operators.wide_allocation`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.kernels.quadratic import allocate_greedily, solve_bounded
from tickfold.operators.grouped import Columns, Group, apply_per_group
from tickfold.operators.panel import Panel, to_date_matrix
from tickfold.operators.problems import (
    OBJECTIVE_FIELDS,
    SOLUTION_COLUMNS,
    EstimationSettings,
    Objective,
    ProblemBatch,
    build_problems,
)
from tickfold.operators.risk import Rebalancing
from tickfold.operators.wide_allocation import solve_wide
from tickfold.runtime import materialize


def optimise_weights(
    panel: Panel,
    objectives: Sequence[Objective],
    estimation: EstimationSettings,
    periods_per_year: int = 1,
) -> DataFrame:
    """Return optimal weights, one row per member and ``objective`` (its list index), and per ``rebalance_ts`` if rolling.

    Groups with too few dates produce no rows. ``status`` is 'ok', 'infeasible', 'singular' or
    'unbounded'. Unless it is 'ok', ``weight`` and the portfolio's ``exp_return`` and ``volatility``
    are null. ``mean_return`` is the member's entry in ``mu``, per period. Ties resolve to the minimum-norm
    solution, except that equal means favour the lower symbol when risk is non-zero but the objective
    ignores it. The job fails if the solver does not converge.

    Two optional columns control the estimate. The series column ``view`` holds each date's expected
    return, which overrides the mean. Rebalances up to the members' ``solved_until`` are skipped.
    """
    setting_cols = {
        name: F.array(
            *(F.lit(getattr(objective, name)) for objective in objectives)
        ).cast("array<double>")
        for name in OBJECTIVE_FIELDS
    }
    if "solved_until" not in panel.members.columns:
        setting_cols["solved_until"] = F.lit(None).cast("date")
    elif estimation.rebalancing:
        panel = _drop_solved_periods(panel, estimation.rebalancing)
    members_df = panel.members.withColumns(setting_cols).select(
        *panel.keys, "symbol", *OBJECTIVE_FIELDS, "solved_until"
    )
    panel = panel.with_members(members_df).with_min_dates(estimation.min_dates())

    def solve_group(block: Group) -> Iterator[Columns]:
        return (
            _solve_problems(block, problems)
            for problems in build_problems(block, estimation)
        )

    solutions_df = apply_per_group(
        panel.narrow().series, panel.keys, "symbol", solve_group, SOLUTION_COLUMNS
    )
    if n_blocks := panel.count_wide_blocks():
        solutions_df = solutions_df.unionByName(
            solve_wide(panel.wide(), n_blocks, estimation)
        )
    return solutions_df.select(
        *panel.keys,
        *(["rebalance_ts"] if estimation.rebalancing else []),
        "objective",
        "symbol",
        "status",
        "mean_return",
        "weight",
        (periods_per_year * F.col("exp_return")).alias("exp_return"),
        F.sqrt(periods_per_year * F.col("variance")).alias("volatility"),
    )


def add_missing_members(panel: Panel, weights_df: DataFrame) -> DataFrame:
    """Return the weights of a single objective, plus a 'no_data' row for each member of a group without weights."""
    return panel.members.join(weights_df, [*panel.keys, "symbol"], "left").fillna(
        {"status": "no_data"}
    )


def _drop_solved_periods(panel: Panel, rebalancing: Rebalancing) -> Panel:
    """Drop dates that only solved rebalances need. Whole periods are dropped, so later rebalance dates do not shift."""
    watermarks_df = panel.members.groupBy(*panel.keys).agg(
        F.min_by("solved_until", "symbol").alias("solved_until")
    )
    n_elapsed = F.size(F.filter("dates", lambda day: day <= F.col("solved_until")))
    n_solved = F.greatest(
        F.ceil((n_elapsed - rebalancing.lookback) / rebalancing.frequency), F.lit(0)
    ).cast("int")
    remaining_dates = F.slice(
        "dates", n_solved * rebalancing.frequency + 1, F.size("dates")
    )
    calendars_df = (
        panel.dated.join(watermarks_df, list(panel.keys))
        .withColumn("dates", remaining_dates)
        .drop("solved_until")
    )
    return replace(panel, calendars=materialize(calendars_df), min_dates=0, at_hand=())


def _solve_problems(members: Group, problems: ProblemBatch) -> Columns:
    """Solve the problems of a single-block group, returning arrays over (windows, objectives, members)."""
    means = (
        to_date_matrix(members, "view")[problems.stop - 1]
        if "view" in members
        else problems.means
    )
    solvable = (problems.status == "ok")[..., None]
    with np.errstate(all="ignore"):
        weights = np.where(
            solvable,
            _solve_weights(problems, np.where(solvable, means[:, None, :], 0.0)),
            np.nan,
        )
        variance = problems.risk.variance_of(weights)[..., None]
    weights = np.where(np.isnan(variance), np.nan, weights)
    return {
        "rebalance_ts": problems.rebalance_ts[:, None, None],
        "objective": np.arange(len(problems.lower))[:, None],
        "symbol": members["symbol"],
        "status": np.where(
            solvable & np.isnan(variance), "singular", problems.status[..., None]
        ),
        "mean_return": means[:, None, :],
        "weight": weights,
        "exp_return": weights @ means[..., None],
        "variance": variance,
    }


def _solve_weights(problems: ProblemBatch, means: np.ndarray) -> np.ndarray:
    """Return each problem's optimal weights. If risk is ignored, allocate greedily by mean; if it is zero, split ties equally."""
    lower = problems.lower[:, None]
    upper = problems.upper[:, None]
    risk_factor = problems.risk_factor[..., None]
    reward_factor = problems.reward_factor[..., None]
    covariance = np.nan_to_num(
        problems.risk.matrix() * risk_factor.max(axis=1, keepdims=True),
        posinf=0,
        neginf=0,
    )
    linear_weights = np.where(
        reward_factor > 0, allocate_greedily(means, lower, upper), 1 / means.shape[-1]
    )
    for problem_idx in map(
        tuple,
        np.argwhere(
            (problems.risk.mean_variance()[:, None] == 0) & (problems.status == "ok")
        ),
    ):
        _, tie_group, tie_counts = np.unique(
            means[problem_idx], return_inverse=True, return_counts=True
        )
        linear_weights[problem_idx] = (
            np.bincount(tie_group, linear_weights[problem_idx]) / tie_counts
        )[tie_group]
    rewards = np.where(risk_factor > 0, reward_factor * means, 0.0)
    quadratic_weights = solve_bounded(
        covariance, rewards, lower, upper, definite=problems.risk.ridge > 0
    )
    return np.where(risk_factor > 0, quadratic_weights, linear_weights)
