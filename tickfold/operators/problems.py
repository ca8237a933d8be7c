"""Portfolio optimisation problems: objectives, risk estimation settings and solvability checks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from tickfold.kernels.covariance import RiskModel, iter_window_batches
from tickfold.kernels.quadratic import is_feasible, tighten_bounds
from tickfold.operators.grouped import Group
from tickfold.operators.panel import to_date_matrix
from tickfold.operators.risk import Rebalancing

# Output schema of both solvers, with one row per problem and member.
SOLUTION_COLUMNS = (
    "rebalance_ts date, objective int, symbol string, status string, "
    "mean_return double, weight double, exp_return double, variance double"
)


@dataclass(frozen=True)
class Objective:
    """Maximise ``w'mu - risk_aversion * w'Sw``, or minimise ``w'Sw`` if the risk aversion is None or null.

    Weights sum to 1 and lie within the bounds. Each field is either a number or, for per-group
    values, a column of the panel's members.
    """

    risk_aversion: float | Column | None = None
    min_weight: float | Column = 0.0
    max_weight: float | Column = 1.0

    def __post_init__(self):
        if (
            isinstance(self.risk_aversion, (int, float))
            and not 0 <= self.risk_aversion < math.inf
        ):
            raise ValueError(
                f"risk aversion must be finite and not negative, not {self.risk_aversion}"
            )

    @classmethod
    def long_short(cls, risk_aversion: float | None = None) -> Objective:
        """Create an objective with unbounded weights."""
        return cls(risk_aversion, -math.inf, math.inf)

    def with_shrunk_means(self, sample_mean_weight: float) -> Objective:
        """Return the equivalent objective when ``mu`` is ``sample_mean_weight`` times each mean plus a common term.

        The weights sum to 1, so the common term adds a constant and shrinkage only raises the risk aversion.
        """
        if not 0 <= sample_mean_weight <= 1:
            raise ValueError(
                f"the share of a member's own mean must lie in [0, 1], not {sample_mean_weight}"
            )
        uses_means = self.risk_aversion is not None and sample_mean_weight > 0
        return replace(
            self,
            risk_aversion=(
                self.risk_aversion / sample_mean_weight if uses_means else None
            ),
        )


OBJECTIVE_FIELDS = tuple(field.name for field in fields(Objective))


@dataclass(frozen=True)
class EstimationSettings:
    """Settings for estimating the covariance ``S``. ``mu`` is the mean return over the same dates.

    Attributes:
        shrunk: Use the Ledoit-Wolf covariance instead of the sample covariance.
        rebalancing: Estimate on the window before each rebalance instead of on the whole panel.
        refuse_singular: Leave a problem unsolved if ``S`` is singular, as its weights may not be unique.
    """

    shrunk: bool = False
    rebalancing: Rebalancing | None = None
    refuse_singular: bool = False

    def min_dates(self) -> int:
        """Return the minimum number of panel dates required to build a problem for a group."""
        return self.rebalancing.lookback + 1 if self.rebalancing else 2


class ProblemBatch(NamedTuple):
    """A batch of problems for one group, one per window and objective.

    Each problem minimises ``risk_factor * w'Sw / 2 - reward_factor * w'mu``, where the factors
    scale the diagonal of ``S`` to about 1. The factors and ``status`` have shape (windows, objectives),
    and the bounds have one entry per objective. A window ends at panel position ``stop`` (exclusive).
    """

    stop: np.ndarray
    rebalance_ts: np.ndarray
    risk: RiskModel
    means: np.ndarray
    status: np.ndarray
    risk_factor: np.ndarray
    reward_factor: np.ndarray
    lower: np.ndarray
    upper: np.ndarray


def build_problems(
    members: Group, estimation: EstimationSettings
) -> Iterator[ProblemBatch]:
    """Estimate a risk model for each window of one group, and check whether each objective is solvable.

    ``members`` holds the group's series, or their condensed form, with an array column for each of the
    :data:`OBJECTIVE_FIELDS`. Rebalances on or before the ``solved_until`` date are skipped.
    """
    dates = members.first("dates")
    n_members = int(members.first("n_members"))
    stops = np.array([len(dates)])
    window_length = len(dates)
    if estimation.rebalancing:
        stops = estimation.rebalancing.positions(len(dates))
        window_length = estimation.rebalancing.lookback
        stops = stops[~(dates[stops] <= members.first("solved_until"))]

    risk_aversion, lower, upper = map(members.first, OBJECTIVE_FIELDS)
    infeasible = ~is_feasible(lower, upper, n_members)
    lower, upper = tighten_bounds(lower, upper, n_members)
    estimate_risk = RiskModel.ledoit_wolf if estimation.shrunk else RiskModel.sample
    for batch_stops, windows in iter_window_batches(
        to_date_matrix(members), stops, window_length
    ):
        with np.errstate(all="ignore"):
            risk = estimate_risk(windows, n_members)
            mean_variance = risk.mean_variance()[:, None]
            singular = ~np.isfinite(mean_variance)
            if estimation.refuse_singular:
                singular |= np.isnan(risk.condition())[:, None]
            risk_factor, reward_factor = _factors(mean_variance, risk_aversion)
        unbounded = (risk_factor == 0) & (reward_factor > 0) & np.isinf(lower)
        status = np.select(
            [infeasible, singular, unbounded],
            ["infeasible", "singular", "unbounded"],
            "ok",
        )
        rebalance_ts = dates.take(batch_stops, mode="clip")
        yield ProblemBatch(
            batch_stops,
            rebalance_ts,
            risk,
            windows.mean(axis=1),
            status,
            risk_factor,
            reward_factor,
            lower,
            upper,
        )


def _factors(
    mean_variance: np.ndarray, risk_aversion: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the risk and reward scaling factors. The risk factor is 0 if the variance or risk aversion is 0."""
    scale = np.where(mean_variance > 0, mean_variance, 1.0)
    has_risk_term = (mean_variance > 0) & (risk_aversion != 0)
    reward_factor = 1 / (scale * np.where(has_risk_term, 2 * risk_aversion, 1.0))
    return has_risk_term / scale, np.where(np.isnan(risk_aversion), 0.0, reward_factor)
