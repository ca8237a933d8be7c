"""Covariance computations on one block of returns, with one row per date and one column per asset."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A matrix is treated as singular if the ratio of its smallest to largest eigenvalue is at most this value.
SINGULAR_RATIO = 1e-10
# Approximate limit on the number of array elements in one batch of windows.
_MAX_BATCH_ELEMENTS = 4_000_000


def iter_window_batches(
    returns: np.ndarray, stops: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (stops, windows) batches of bounded size. Each window holds the ``length`` rows before its stop."""
    n_columns = returns.shape[1]
    batch_size = max(1, _MAX_BATCH_ELEMENTS // (n_columns * max(n_columns, length)))
    for start in range(0, len(stops), batch_size):
        batch_stops = stops[start : start + batch_size]
        yield batch_stops, returns.take(
            batch_stops[:, None] + np.arange(-length, 0), axis=0
        )


def center_columns(returns: np.ndarray) -> np.ndarray:
    """Subtract each column's mean. Shifting by the first row makes a constant column exactly zero."""
    shifted = returns - returns[..., :1, :]
    return shifted - shifted.mean(axis=-2, keepdims=True)


class RiskModel(NamedTuple):
    """Covariance matrices ``scale * x'x + ridge * I`` for a batch of windows of centred returns ``x``.

    ``x`` may be any rotation of the ``n_assets`` original columns. Only :meth:`matrix` and
    :meth:`variance_of` require the unrotated columns.
    """

    x: np.ndarray
    n_assets: int
    scale: np.ndarray
    ridge: np.ndarray
    shrinkage: np.ndarray

    @classmethod
    def sample(cls, windows: np.ndarray, n_assets: int) -> RiskModel:
        """Estimate the sample covariance, with divisor n - 1."""
        zeros = np.zeros(len(windows))
        return cls(
            center_columns(windows),
            n_assets,
            zeros + 1 / (windows.shape[1] - 1),
            zeros,
            zeros,
        )

    @classmethod
    def ledoit_wolf(cls, windows: np.ndarray, n_assets: int) -> RiskModel:
        """Estimate the covariance with shrinkage towards a scaled identity (Ledoit and Wolf, 2004)."""
        x = center_columns(windows)
        n_dates = windows.shape[1]
        gram = _smaller_gram(x) / n_dates
        gram_dim = gram.shape[-1]
        target = np.trace(gram, axis1=1, axis2=2) / n_assets
        residual = gram - target[:, None, None] * np.eye(gram_dim)
        distance = (residual**2).sum(axis=(1, 2)) + (n_assets - gram_dim) * target**2
        fourth_moment = ((x**2).sum(axis=2) ** 2).mean(axis=1)
        excess = fourth_moment - (gram**2).sum(axis=(1, 2))
        noise = np.where(excess > 1e-13 * fourth_moment, excess / n_dates, 0.0)
        shrinkage = np.divide(
            np.minimum(noise, distance),
            distance,
            out=np.zeros(len(x)),
            where=distance > 0,
        )
        return cls(
            x, n_assets, (1 - shrinkage) / n_dates, shrinkage * target, shrinkage
        )

    def mean_variance(self) -> np.ndarray:
        """Return the mean of each covariance matrix's diagonal."""
        return self.scale * (self.x**2).sum(axis=(1, 2)) / self.n_assets + self.ridge

    def condition(self) -> np.ndarray:
        """Return the condition number of each matrix, or NaN if it is singular."""
        gram = _smaller_gram(self.x)
        eigvals = np.linalg.eigvalsh(np.where(np.isfinite(gram), gram, 0.0))
        min_eig = eigvals[:, 0] if gram.shape[-1] == self.n_assets else 0.0
        min_eig = self.scale * np.maximum(min_eig, 0) + self.ridge
        max_eig = self.scale * eigvals[:, -1] + self.ridge
        return np.divide(
            max_eig,
            min_eig,
            out=np.full(len(gram), np.nan),
            where=min_eig > SINGULAR_RATIO * max_eig,
        )

    def matrix(self) -> np.ndarray:
        """Build the dense covariance matrices."""
        return self.scale[:, None, None] * (self.x.mT @ self.x) + self.ridge[
            :, None, None
        ] * np.eye(self.n_assets)

    def variance_of(self, weights: np.ndarray) -> np.ndarray:
        """Compute the portfolio variance ``w'Sw`` for weights of shape (windows, portfolios, assets).

        The result is a sum of squares, so it is never negative.
        """
        returns = weights @ self.x.mT
        return self.scale[:, None] * (returns**2).sum(axis=2) + self.ridge[
            :, None
        ] * (weights**2).sum(axis=2)


def _smaller_gram(x: np.ndarray) -> np.ndarray:
    """Return the smaller of the Gram matrices x'x and xx'. Both have the same non-zero eigenvalues."""
    return x.mT @ x if x.shape[2] <= x.shape[1] else x @ x.mT


def pairwise_correlation(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of shared non-NaN dates and the correlation over them for each left/right column pair.

    The correlation is NaN if either column is constant on those dates.
    """
    (a, valid_a), (b, valid_b) = _center_ignoring_nan(left), _center_ignoring_nan(right)
    count = valid_a.T @ valid_b
    sum_a, sum_b = a.T @ valid_b, valid_a.T @ b
    sum_sq_a = (a * a).T @ valid_b
    sum_sq_b = valid_a.T @ (b * b)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_a = sum_sq_a - sum_a**2 / count
        sq_dev_b = sum_sq_b - sum_b**2 / count
        correlation = (a.T @ b - sum_a * sum_b / count) / np.sqrt(sq_dev_a * sq_dev_b)
        # A series that is nearly constant on the shared dates causes catastrophic cancellation, so re-centre on them.
        unstable = (count > 1) & (
            (sq_dev_a < 1e-2 * sum_sq_a) | (sq_dev_b < 1e-2 * sum_sq_b)
        )
        for row in np.flatnonzero(unstable.any(axis=1)):
            cols = np.flatnonzero(unstable[row])
            nan_mask = np.where(valid_a[:, [row]] * valid_b[:, cols] > 0, 0.0, np.nan)
            x, y = (
                _center_ignoring_nan(side + nan_mask)[0]
                for side in (left[:, [row]], right[:, cols])
            )
            correlation[row, cols] = (x * y).sum(axis=0) / np.sqrt(
                (x * x).sum(axis=0) * (y * y).sum(axis=0)
            )
    return count.astype(np.int64), np.where(
        count > 1, np.clip(correlation, -1, 1), np.nan
    )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the column pairs whose correlation on their shared dates may reach ``threshold``.

    Each column is standardised once over its own non-NaN dates, and one matrix product prunes the pairs.
    Dropping m dates that the other column lacks removes at most the m largest squares, which bounds the
    change in variance and mean. For columns with identical dates, the product is the correlation itself.
    """
    sides = []
    for x, valid in map(_center_ignoring_nan, (left, right)):
        _, first_idx, calendar_ids = np.unique(
            np.packbits(valid > 0, axis=0),
            axis=1,
            return_index=True,
            return_inverse=True,
        )
        with np.errstate(all="ignore"):
            x = x / abs(x).max(axis=0, initial=np.finfo(float).tiny)
            sides.append(
                (
                    (x / np.maximum(np.linalg.norm(x, axis=0), 1)).astype(np.float32),
                    valid[:, first_idx],
                    calendar_ids,
                )
            )
    overlap = (sides[0][1].T @ sides[1][1]).astype(int)
    bounds = []
    for (x, calendars, own_ids), (*_, other_ids), n_shared in zip(
        sides, sides[::-1], (overlap, overlap.T)
    ):
        n_dropped = (calendars.sum(axis=0).astype(int)[:, None] - n_shared)[own_ids]
        top_sum_sq = np.cumulative_sum(
            -np.sort(-(x.T**2)), axis=1, include_initial=True
        )
        dropped_sq = np.take_along_axis(top_sum_sq, n_dropped, axis=1)
        shift = (dropped_sq * n_dropped / np.maximum(n_shared[own_ids], 1)).astype(
            np.float32
        )
        bounds.append(
            (
                np.sqrt(np.maximum(1 - dropped_sq - shift - 1e-4, 0))[:, other_ids],
                np.sqrt(shift)[:, other_ids],
            )
        )
    (min_norm_a, shift_a), (min_norm_b, shift_b) = bounds
    min_product = threshold * min_norm_a * min_norm_b.T - shift_a * shift_b.T - 1e-3
    return (threshold <= 0) | ~(sides[0][0].T @ sides[1][0] < min_product)


def normalize_columns(values: np.ndarray) -> np.ndarray:
    """Centre each column, ignoring NaNs, and scale it to unit norm. NaNs and constant columns become 0."""
    with np.errstate(all="ignore"):
        x, _ = _center_ignoring_nan(values)
        x = x / abs(x).max(axis=0)
        return np.nan_to_num(x / np.linalg.norm(x, axis=0))


def _center_ignoring_nan(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns centred on their non-NaN means, with NaNs set to 0, and the 0/1 mask of non-NaN values."""
    valid = ~np.isnan(values)
    shifted = np.where(
        valid, values - np.fmin.reduce(values, axis=0, initial=np.inf), 0.0
    )
    return (
        shifted - shifted.sum(axis=0) / np.maximum(valid.sum(axis=0), 1)
    ) * valid, valid.astype(float)
