"""Regularised linear and logistic regression, fitted from aggregates over all training rows.

MLlib fits one such model per job and scales penalties differently. Here the entire grid, across all
folds, takes one pass for regression and one pass per Newton step for classification.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from tickfold.kernels.linear import solve_penalised
from tickfold.models.dataset import TrainingStats
from tickfold.models.search import BroadcastSearch, FitSpec
from tickfold.models.shards import Shards, shuffle_into_shards, scan_shards

_MIN_SHARDS = 4
_MAX_NEWTON_PASSES = 100
# Convergence threshold for the Newton step size. The remaining error is roughly the square of the last step.
_STEP_TOLERANCE = 1e-5


class LinearRegressor(NamedTuple):
    """A fitted linear regression with coefficients on standardised features (intercept last) and its training MSE."""

    side: TrainingStats
    coefficients: np.ndarray
    train_mse: float

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, None]:
        """Return predictions for standardised features."""
        return (x * self.coefficients[:-1]).sum(axis=1) + self.coefficients[-1], None


class LinearRegressionSearch(BroadcastSearch):
    """Minimises ``mse / 2 + alpha * (l1_share * sum|b| + (1 - l1_share) * sum(b^2) / 2)``.

    The grid parameters and their defaults are ``alpha`` (0), ``l1_share`` (0), ``fit_intercept`` (true) and
    ``penalised`` (true). If ``penalised`` is false, ``alpha`` is treated as 0. Rank-deficient least squares
    returns the minimum-norm solution.
    """

    refit_alongside = True

    def _fit(self, fits: Sequence[FitSpec]) -> list[LinearRegressor]:
        jobs = {fit.side.fold: _CrossProducts(fit.side) for fit in fits}
        products_by_fold = dict(
            zip(jobs, scan_shards(self.data).total(list(jobs.values())))
        )
        return [
            _fit_regression(products_by_fold[fit.side.fold], fit.side, **fit.params)
            for fit in fits
        ]


class _CrossProducts(NamedTuple):
    """Computes cross products of the standardised features and label, the sufficient statistics for regression."""

    side: TrainingStats

    def on_shard(self, x: np.ndarray, targets: np.ndarray) -> np.ndarray:
        columns = np.column_stack([x, targets])
        return columns.T @ columns


def _fit_regression(
    cross_products: np.ndarray,
    side: TrainingStats,
    alpha: float = 0.0,
    l1_share: float = 0.0,
    fit_intercept: bool = True,
    penalised: bool = True,
) -> LinearRegressor:
    """Fit a linear regression from aggregated cross products.

    The features are centred, so the slopes are the same with and without an intercept.
    """
    n_features = len(side.mean)
    alpha = alpha if penalised else 0.0
    moments = cross_products.reshape(n_features + 1, -1) / side.n_rows
    gram = moments[:-1, :-1]
    xy = moments[:-1, -1] * side.label_scale
    hessian = gram + alpha * (1 - l1_share) * np.eye(n_features)
    slopes = solve_penalised(hessian, xy, np.full(n_features, alpha * l1_share))
    intercept = side.label_mean if fit_intercept else 0.0
    variance = moments[-1, -1] * side.label_scale**2 - slopes @ (2 * xy - gram @ slopes)
    return LinearRegressor(
        side,
        np.append(slopes, intercept),
        max(variance, 0) + (side.label_mean - intercept) ** 2,
    )


class LinearClassifier(NamedTuple):
    """A fitted classifier with one coefficient column per class (intercept last) and the summed training ``objective``.

    Binary classification uses a single column, with the second class as the positive class.
    """

    side: TrainingStats
    coefficients: np.ndarray
    objective: float

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-scoring class (the lowest label on ties) and the normalised logistic probabilities."""
        scores = x @ self.coefficients[:-1] + self.coefficients[-1]
        if len(self.side.classes) == 2:
            scores = np.column_stack([-scores, scores])
        probabilities = 1 / (1 + np.exp(-np.maximum(scores, -700)))
        return self.side.classes[
            scores.argmax(axis=1)
        ], probabilities / probabilities.sum(axis=1, keepdims=True)


class LogisticSearch(BroadcastSearch):
    """One-versus-rest logistic regression with an unpenalised intercept, fitted by the proximal Newton method.

    Minimises ``C * summed loss + l1_share * sum|b| + (1 - l1_share) * sum(b^2) / 2``. The grid
    parameters and their defaults are ``C`` (1) and ``l1_share`` (0).
    """

    refit_alongside = True

    def _fit(self, fits: Sequence[FitSpec]) -> list[LinearClassifier]:
        n_classes = len(self.data.classes)
        columns = [1] if n_classes == 2 else range(n_classes)
        states_by_fit = [
            [_NewtonState(fit.side, column, **fit.params) for column in columns]
            for fit in fits
        ]
        states = [state for group in states_by_fit for state in group]
        with shuffle_into_shards(self.data, len(states), _MIN_SHARDS) as shards:
            _run_newton_passes(shards, states)
        return [
            LinearClassifier(
                fit.side,
                np.column_stack([s.trial for s in group]),
                sum(s.objective for s in group),
            )
            for fit, group in zip(fits, states_by_fit)
        ]


@dataclass
class _NewtonState:
    """Solver state for a one-versus-rest fit: the ``best`` coefficients so far and the ``trial`` to evaluate next."""

    side: TrainingStats
    column: int
    C: float = 1.0
    l1_share: float = 0.0
    objective: float = field(init=False, default=np.inf)

    def __post_init__(self):
        if self.C <= 0 or not 0 <= self.l1_share <= 1:
            raise ValueError("C must be positive and l1_share must lie in [0, 1]")
        self.best = self.trial = np.zeros(len(self.side.mean) + 1)

    def on_shard(self, x: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the shard's loss, gradient and Hessian at the trial coefficients."""
        design = np.column_stack([x, np.ones(len(x))])
        sign = 2 * targets[:, self.column] - 1
        neg_margin = -sign * (design @ self.trial)
        loss = np.logaddexp(0, neg_margin)
        error_probability = np.exp(neg_margin - loss)
        gradient = -(sign * error_probability) @ design
        design *= np.sqrt(error_probability * (1 - error_probability))[:, None]
        return np.concatenate([loss.sum(), gradient, design.T @ design], axis=None)

    def goes_on(self, sums: np.ndarray) -> bool:
        """Take a Newton step, or halve the last step if the objective increased. Return False once converged."""
        b, size = self.trial, len(self.trial)
        penalty_mask = np.append(np.ones(size - 1), 0)
        l1 = self.l1_share * penalty_mask
        l2 = (1 - self.l1_share) * penalty_mask
        (loss,), gradient, hessian = np.split(self.C * sums, [1, 1 + size])
        objective = loss + l1 @ abs(b) + l2 @ b**2 / 2
        improvement = self.objective - objective
        if improvement < -1e-12 * objective:
            self.trial = (self.best + b) / 2
        else:
            hessian = hessian.reshape(size, size) + 1e-10 * np.eye(size)
            self.best, self.objective = b, objective
            self.trial = solve_penalised(
                hessian + np.diag(l2), hessian @ b - gradient, l1, start=b
            )
        return (
            abs(self.trial - self.best).max() >= _STEP_TOLERANCE
            and abs(improvement) >= 1e-12
        )


def _run_newton_passes(shards: Shards, states: list[_NewtonState]) -> None:
    for _ in range(_MAX_NEWTON_PASSES):
        states = [
            state
            for state, sums in zip(states, shards.total(states))
            if state.goes_on(sums)
        ]
        if not states:
            return
    raise RuntimeError(
        f"{len(states)} linear classifiers had not settled after {_MAX_NEWTON_PASSES} passes"
    )
