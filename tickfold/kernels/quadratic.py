"""Batched quadratic programming solver for mean-variance weights over one portfolio's covariance matrices.

Each problem minimises ``w'Sw / 2 - c'w``, with covariance ``S`` and linear term ``c``, subject to
box constraints and the budget constraint ``sum(w) = 1``.
"""

from __future__ import annotations

import numpy as np

# Tolerance on the budget constraint when checking whether bounds are feasible.
BUDGET_TOLERANCE = 1e-9
# Keeps Newton steps finite along zero-variance directions. It shortens steps but does not change the optimum.
_DAMPING = 1e-13
# Relative and absolute tolerances for a zero gradient. The former scales with the magnitude of the summed terms.
_TOLERANCE, _SLOPE_FLOOR = 1e-13, 1e-19
# A problem has converged after this many consecutive iterations with no change to the active set.
_STALLED_STEP_LIMIT = 2
# A weight rarely enters or leaves the active set more than twice, so reaching this limit indicates cycling.
STEPS_PER_ASSET = 20
# Tolerances for detecting non-unique optima: relative gradient difference and null space eigenvalue cutoff.
_TIED_SLOPE, _NO_RISK = 1e-10, 1e-12


def is_feasible(lower: np.ndarray, upper: np.ndarray, n_assets: int) -> np.ndarray:
    """Return whether weights within the bounds can sum to 1."""
    budget_feasible = (n_assets * lower <= 1 + BUDGET_TOLERANCE) & (
        n_assets * upper >= 1 - BUDGET_TOLERANCE
    )
    return budget_feasible & (lower <= upper)


def tighten_bounds(
    lower: np.ndarray, upper: np.ndarray, n_assets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tighten each bound to the limit implied by the budget and the opposite bound, always allowing equal weights."""
    if n_assets == 1:
        return np.ones_like(lower), np.ones_like(upper)
    equal_weight = 1 / n_assets
    n_others = n_assets - 1
    lower = np.fmin(lower, equal_weight)
    upper = np.fmax(upper, equal_weight)
    return np.clip(1 - n_others * upper, lower, equal_weight), np.clip(
        1 - n_others * lower, equal_weight, upper
    )


def allocate_greedily(
    scores: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Start every weight at its lower bound and allocate the remaining budget in descending score order.

    Ties go to the earlier asset. The result is optimal when the objective has no risk term.
    Bounds must be finite and have a last axis of length 1.
    """
    rank = np.argsort(np.argsort(-scores, axis=-1, kind="stable"), axis=-1)
    remaining_budget = 1 - scores.shape[-1] * lower
    return np.clip(lower + remaining_budget - rank * (upper - lower), lower, upper)


def solve_bounded(
    covariance: np.ndarray,
    linear_term: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    definite: np.ndarray | bool = False,
) -> np.ndarray:
    """Solve a batch of bounded mean-variance problems with the primal active-set method.

    Each iteration moves the free weights towards their optimum and adds the blocking bound to the
    active set. If no bound blocks the step, the weight with the largest KKT violation is released.
    If the optimum is not unique, a second stage selects the minimum-norm solution, so identical
    assets get equal weights.

    Args:
        covariance: Positive semidefinite matrices, of shape (windows, p, p), scaled to about 1.
        linear_term: Linear coefficients, of shape (windows, objectives, p).
        lower, upper: Feasible bounds per objective, of shape (objectives, 1). They may be infinite.
        definite: Mask of matrices known to be positive definite, which guarantees a unique optimum.

    Returns:
        Optimal weights with the same shape as ``linear_term``.

    Raises:
        RuntimeError: If a problem does not converge within the iteration limit.
    """
    std_devs = np.sqrt(np.diagonal(covariance, axis1=1, axis2=2))
    weights, free = _starting_point(
        linear_term - std_devs[:, None] ** 2 / 2, lower, upper
    )
    gradient = weights @ covariance - linear_term
    stalled_steps = np.zeros(linear_term.shape[:2], int)
    tie_candidates = free.copy()
    for _ in range(STEPS_PER_ASSET * (linear_term.shape[-1] + 3)):
        window, objective = unconverged = np.nonzero(
            stalled_steps < _STALLED_STEP_LIMIT
        )
        if not len(window):
            return _break_ties_by_min_norm(
                covariance,
                weights,
                tie_candidates & ~np.reshape(definite, (-1, 1, 1)),
                lower,
                upper,
            )
        low, high = lower[objective], upper[objective]
        step, budget_multiplier = _compute_newton_step(
            covariance, window, gradient[unconverged], free[unconverged]
        )
        new_weights, blocking = _step_to_bound(weights[unconverged], step, low, high)
        weights[unconverged] = new_weights
        gradient = weights @ covariance - linear_term

        reduced_grad = gradient[unconverged] - budget_multiplier
        window_std = std_devs[window]
        scale = (
            window_std * (window_std * abs(new_weights)).sum(axis=1, keepdims=True)
            + abs(linear_term[unconverged])
            + abs(budget_multiplier)
        )
        violation = (
            np.maximum(
                -reduced_grad * (new_weights < high), reduced_grad * (new_weights > low)
            )
            - _TOLERANCE * scale
        )
        violation *= ~free[unconverged] & ~blocking.any(axis=1, keepdims=True)
        released = _largest(violation) & (violation > _SLOPE_FLOOR)
        free[unconverged] = (free[unconverged] & ~blocking) | released
        tie_candidates[unconverged] = free[unconverged] | (
            abs(reduced_grad) <= _TIED_SLOPE * scale + _SLOPE_FLOOR
        )
        stalled_steps[unconverged] = np.where(
            (blocking | released).any(axis=1), 0, stalled_steps[unconverged] + 1
        )
    raise RuntimeError(
        f"the weights of {linear_term.shape[-1]} assets did not settle within the step limit"
    )


def _break_ties_by_min_norm(
    covariance: np.ndarray,
    weights: np.ndarray,
    tie_candidates: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Replace each solution with the minimum-norm optimum.

    Optima differ only in the ``tie_candidates`` weights, which are free or have a zero reduced gradient,
    and only along zero-variance directions that preserve the budget constraint.
    """
    for window in np.flatnonzero(tie_candidates.any(axis=(1, 2))):
        if not _null_space_basis(covariance[window]).size:
            continue
        for mask in np.unique(tie_candidates[window], axis=0):
            if (
                basis := _null_space_basis(covariance[window][np.ix_(mask, mask)])
            ).size:
                for objective in np.flatnonzero(
                    (tie_candidates[window] == mask).all(axis=1)
                ):
                    solution = weights[window, objective]
                    solution[mask] = _solve_min_norm(
                        solution[mask], basis, lower[objective], upper[objective]
                    )
    return weights


def _null_space_basis(covariance: np.ndarray) -> np.ndarray:
    """Return orthonormal columns spanning the zero-variance directions whose components sum to 0.

    Uses the correlation matrix so that one highly volatile asset does not make the others appear riskless.
    """
    std_devs = np.sqrt(covariance.diagonal())
    std_devs[std_devs == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / std_devs / std_devs[:, None]
    )
    basis, _ = np.linalg.qr(eigenvectors[:, eigenvalues < _NO_RISK] / std_devs[:, None])
    column_sums = basis.sum(axis=0)
    return (
        basis @ np.linalg.svd(column_sums[None])[2][1:].T
        if np.linalg.norm(column_sums) > 1e-7
        else basis
    )


def _solve_min_norm(
    weights: np.ndarray, basis: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Find the minimum-norm bounded weights reachable along ``basis``, using the active-set method.

    Vertices are often degenerate here, so the first eligible weight is fixed or released to prevent
    cycling (Bland's rule).
    """
    active_signs = np.zeros(len(weights))
    for _ in range(STEPS_PER_ASSET * (len(weights) + 3)):
        active_idx = np.flatnonzero(active_signs)
        multipliers = np.linalg.lstsq(basis[active_idx].T, weights @ basis)[0]
        step = basis @ (multipliers @ basis[active_idx] - weights @ basis)
        step[(active_signs != 0) | (abs(step) < 1e-12)] = 0
        (weights,), (blocking,) = _step_to_bound(
            weights[None], step[None], lower, upper
        )
        if blocking.any():
            active_signs[blocking] = np.sign(step[blocking])
        elif len(
            release_candidates := active_idx[
                multipliers * active_signs[active_idx] > 1e-10
            ]
        ):
            active_signs[release_candidates[0]] = 0
        else:
            return weights
    raise RuntimeError(
        f"the ties between {len(weights)} assets did not settle within the step limit"
    )


def _largest(values: np.ndarray) -> np.ndarray:
    """Return a one-hot mask of the first maximum along the last axis."""
    return np.arange(values.shape[-1]) == values.argmax(axis=-1, keepdims=True)


def _starting_point(
    scores: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return feasible initial weights and a mask of the free weights.

    Long-only problems start at a vertex because their solutions tend to be sparse. Others start at equal weights.
    """
    long_only = lower >= 0
    equal_weight = 1 / scores.shape[-1]
    weights = allocate_greedily(
        scores,
        np.where(long_only, lower, equal_weight),
        np.where(long_only, upper, equal_weight),
    )
    free = (weights > lower) & (weights < upper)
    # The budget constraint requires at least one free weight, even if that weight is at a bound.
    return weights, free | (~free.any(axis=-1, keepdims=True) & _largest(weights))


def _step_to_bound(
    weights: np.ndarray, step: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``step`` up to the first bound and return the new weights and a mask of the blocking weight, if any."""
    bound = np.where(step < 0, lower, upper)
    step_ratios = np.divide(
        bound - weights, step, out=np.full(weights.shape, np.inf), where=step != 0
    )
    blocking = _largest(-step_ratios) & (step_ratios < 1)
    new_weights = weights + np.minimum(step_ratios.min(axis=1, keepdims=True), 1) * step
    return np.where(blocking, bound, np.clip(new_weights, lower, upper)), blocking


def _compute_newton_step(
    covariance: np.ndarray, window: np.ndarray, gradient: np.ndarray, free: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the KKT system for the budget-neutral Newton step and the budget constraint's Lagrange multiplier.

    Only free weights move, and the multiplier equals their common gradient after the step. Problems with
    fewer free weights are padded with identity rows so that all systems in the batch have the same size.
    """
    n_free = free.sum(axis=1, keepdims=True)
    max_free = n_free.max()
    free_idx = np.argsort(~free, axis=1, kind="stable")[:, :max_free]
    valid_mask = np.arange(max_free) < n_free
    hessian = covariance[
        window[:, None, None], free_idx[:, :, None], free_idx[:, None, :]
    ]

    kkt_matrix = np.zeros((len(free), max_free + 1, max_free + 1))
    kkt_matrix[:, :max_free, :max_free] = hessian * (
        valid_mask[:, :, None] & valid_mask[:, None, :]
    )
    kkt_matrix[:, range(max_free), range(max_free)] += np.where(
        valid_mask, _DAMPING, 1.0
    )
    kkt_matrix[:, :max_free, max_free] = kkt_matrix[:, max_free, :max_free] = valid_mask
    rhs = np.zeros((len(free), max_free + 1, 1))
    rhs[:, :max_free, 0] = -np.take_along_axis(gradient, free_idx, axis=1) * valid_mask
    solution = np.linalg.solve(kkt_matrix, rhs)[..., 0]

    step = np.zeros(free.shape)
    np.put_along_axis(step, free_idx, solution[:, :max_free] * (n_free > 1), axis=1)
    return step, -solution[:, max_free:]
