"""Newton's method on the dual of a mean-variance problem, where each iteration needs only sums over assets.

With the covariance ``scale * X'X + ridge * I``, there is one dual variable per date and one for the
budget constraint. Given these ``prices``, each asset's weight depends only on its own returns: its
reward minus the cost of its exposure to each date, divided by the ridge and clipped to the bounds.
The solver finds the dual variables at which those weights are optimal. It starts with a large ridge
(the smoothing parameter ``softness``), which makes the problem nearly quadratic, and decays it to
the true value.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickfold.kernels.covariance import center_columns

# Smoothing floor for a covariance without a ridge, relative to the magnitude of the dual variables.
_MIN_SMOOTHING = 4e-9
_SMOOTHING_DECAY = 0.05
# Step sizes at which the line search evaluates the slope of the dual objective.
_STEP_SIZES = np.unique(
    np.concatenate([np.linspace(0, 1, 65), 2.0 ** np.arange(-16, 17)])
)
_FULL_STEP_INDEX = int(np.searchsorted(_STEP_SIZES, 1.0))


class AssetBlock(NamedTuple):
    """Centred returns over a problem's window (one row per date) and expected returns for a block of assets."""

    x: np.ndarray
    means: np.ndarray


class DualSolver(NamedTuple):
    """The parameters and solver state of one optimisation problem.

    The problem is to minimise ``risk_factor * w'Sw / 2 - reward_factor * w'mu`` on the ``length``
    dates before index ``stop``. ``move`` is the next proposed update to the dual variables ``prices``.
    """

    stop: int
    length: int
    scale: float
    ridge: float
    risk_factor: float
    reward_factor: float
    min_weight: float
    max_weight: float
    prices: np.ndarray
    move: np.ndarray
    softness: float
    done: bool
    exp_return: float
    variance: float

    def block(self, returns: np.ndarray, views: np.ndarray | None) -> AssetBlock:
        """Build a block from this problem's window of ``returns``. If given, ``views`` replace the sample means."""
        window = returns[self.stop - self.length : self.stop]
        return AssetBlock(
            center_columns(window),
            window.mean(axis=0) if views is None else views[self.stop - 1],
        )

    def weights(self, block: AssetBlock) -> np.ndarray:
        """Return the block's optimal weights for the current dual variables."""
        return self._bounded(
            self.reward_factor * block.means - self.prices @ self._exposure(block)
        )

    def sums(self, block: AssetBlock) -> np.ndarray:
        """Compute a block's partial sums for :meth:`advanced`: line search slopes, then the full-step Newton system."""
        exposure = self._exposure(block)
        net_reward = self.reward_factor * block.means - self.prices @ exposure
        cost_delta = self.move @ exposure
        trial_weights = self._bounded(net_reward - _STEP_SIZES[:, None] * cost_delta)
        weights = trial_weights[_FULL_STEP_INDEX]
        free = (weights > self.min_weight) & (weights < self.max_weight)
        x_free = exposure[:, free]
        moments = [weights @ block.means, weights @ weights, block.x @ weights]
        newton_terms = [
            x_free @ weights[free],
            exposure @ (weights * ~free),
            (x_free @ x_free.T)[_lower_triangle(len(x_free))],
        ]
        return np.concatenate(
            [trial_weights @ cost_delta, *moments, *newton_terms], axis=None
        )

    def advanced(self, sums: np.ndarray) -> DualSolver:
        """Return the solver state after one iteration, given the sums aggregated over all blocks.

        If the proposed step increases the dual objective sufficiently, accept it and compute the next
        Newton step. Otherwise, rescale it to the point where the objective stops increasing.
        """
        slope_sums, full_step_sums = np.split(sums, [len(_STEP_SIZES)])
        slope = (
            slope_sums
            - self.move[-1]
            - (self.prices[:-1] + _STEP_SIZES[:, None] * self.move[:-1])
            @ self.move[:-1]
        )
        min_increase = (
            np.diff(_STEP_SIZES[: _FULL_STEP_INDEX + 1])
            @ slope[1 : _FULL_STEP_INDEX + 1]
        )
        negligible = abs(self.move).max() < 1e-15 * self._magnitude()
        if (
            slope[0] <= 0
            or negligible
            or (
                min_increase > 0.1 * slope[0]
                and slope[_FULL_STEP_INDEX] < 0.5 * slope[0]
            )
        ):
            return self._replace(prices=self.prices + self.move)._with_newton_move(
                full_step_sums
            )
        if slope[-1] > 1e-9 * slope[0]:
            return self._replace(move=_STEP_SIZES[-1] * self.move)
        crossing_idx = np.argmax(slope <= 1e-9 * slope[0])
        lower, upper = _STEP_SIZES[crossing_idx - 1 : crossing_idx + 1]
        best_step_size = np.interp(
            0, -slope[crossing_idx - 1 : crossing_idx + 1], [lower, upper]
        )
        return self._replace(
            prices=self.prices + lower * self.move,
            move=(best_step_size - lower) * self.move,
        )

    def _exposure(self, block: AssetBlock) -> np.ndarray:
        return np.vstack(
            [
                np.sqrt(self.risk_factor * self.scale) * block.x,
                np.ones(len(block.means)),
            ]
        )

    def _bounded(self, net_reward: np.ndarray) -> np.ndarray:
        return np.clip(net_reward / self.softness, self.min_weight, self.max_weight)

    def _magnitude(self) -> float:
        return max(1.0, abs(self.prices).max())

    def _with_newton_move(self, sums: np.ndarray) -> DualSolver:
        size = len(self.prices)
        magnitude = self._magnitude()
        (exp_return, sq_norm), returns, free_sum, bound_sum, gram_tril = np.split(
            sums, np.cumsum([2, size - 1, size, size])
        )
        gram = np.empty((size, size))
        gram[_lower_triangle(size)] = gram.T[_lower_triangle(size)] = gram_tril

        def solve_newton_step(smoothing: float) -> tuple[np.ndarray, float]:
            """Return the step to the optimum for the current active set, and its size in weights and dual variables."""
            gradient = (
                free_sum * self.softness / smoothing
                + bound_sum
                - np.append(self.prices[:-1], 1)
            )
            # With every weight at a bound, the budget's dual variable has no curvature, so update it alone first.
            all_at_bounds = gram[-1, -1] == 0
            if all_at_bounds and abs(gradient[-1]) > 1e-12:
                gradient[:-1] = 0
            step = np.linalg.solve(
                gram / smoothing + np.diag(np.append(np.ones(size - 1), all_at_bounds)),
                gradient,
            )
            return step, np.sqrt(abs(step @ gram @ step)) / smoothing + abs(step).max()

        smoothing, (step, distance) = self.softness, solve_newton_step(self.softness)
        final_smoothing = max(
            self.risk_factor * self.ridge,
            _MIN_SMOOTHING * 2 ** np.floor(np.log2(magnitude)),
        )
        converged = smoothing <= final_smoothing and distance < max(
            1e-11, 2e-15 * magnitude / smoothing
        )
        if smoothing > final_smoothing and distance < 0.1 * np.sqrt(sq_norm):
            smoothing = max(smoothing * _SMOOTHING_DECAY, final_smoothing)
            step, _ = solve_newton_step(smoothing)
        variance = self.scale * returns @ returns + self.ridge * sq_norm
        return self._replace(
            move=step,
            softness=smoothing,
            done=bool(converged),
            exp_return=exp_return,
            variance=variance,
        )


def _lower_triangle(size: int) -> np.ndarray:
    """Return the lower-triangle mask, so that only half of a symmetric matrix has to be transferred."""
    return np.tri(size, dtype=bool)
