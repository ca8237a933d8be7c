"""Exact split gains for many tree nodes, measured as the reduction in absolute deviation from the median.

Rows are grouped by node, and ``size`` holds each node's row count. ``rows`` stacks an array of weights and an
array of integer labels, sorted by ascending label within each node.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

# Gains within this relative tolerance may tie when splits are scored.
TIE_TOLERANCE = 2.0**-19
_MAX_LABEL_BUCKETS = 64
# Splits are evaluated in batches whose label buckets hold up to about this many rows.
_ROWS_PER_BATCH = 2**16


def weighted_median_bounds(
    weight: np.ndarray, label: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Return the lower and upper weighted median label for each weight vector in ``weight`` and each node."""
    cum_weight = weight.cumsum()
    ends = cum_weight[np.concatenate([size] * len(weight)).cumsum() - 1]
    twice_midpoint = ends + np.concatenate([[0], ends[:-1]])
    indices = cum_weight.searchsorted(
        [(twice_midpoint - 1) // 2, twice_midpoint // 2], "right"
    )
    return label.take(indices, mode="wrap").reshape(2, -1, len(size))


def compute_split_gains(
    size: np.ndarray, rows: np.ndarray, reordered: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Compute the gain of splitting after each row, for each row ordering in ``reordered``.

    Intended for small nodes: every label in a node is tried as the median of both sides.
    """
    starts = size.cumsum() - size
    offsets = np.arange(size.max())[:, None]
    indices = starts + np.minimum(offsets, size - 1)
    (weight, medians), (weights, labels) = rows.take(indices, axis=1), reordered.take(
        indices, axis=2
    )
    weight *= offsets < size
    cum_weight, cum_sum = _cumsum_in_place(np.array([weight, weight * medians]), 1)
    total_loss = (
        medians * (2 * cum_weight - cum_weight[-1]) + cum_sum[-1] - 2 * cum_sum
    )[:, None]

    (left_loss, scratch), split_loss = np.zeros(
        (2, len(offsets), len(labels), len(size)), np.int64
    ), np.zeros_like(labels)
    for offset in range(len(offsets) - min_leaf):
        np.abs(
            np.subtract(labels[:, offset], medians[:, None], out=scratch), out=scratch
        )
        left_loss += np.multiply(
            scratch, np.ascontiguousarray(weights[:, offset]), out=scratch
        )
        if offset + 1 >= min_leaf:
            split_loss[:, offset] = left_loss.min(axis=0) + np.subtract(
                total_loss, left_loss, out=scratch
            ).min(axis=0)
    gain = (total_loss.min(axis=0) - split_loss) * (
        np.minimum(offsets + 1, size - offsets - 1) >= min_leaf
    )
    flat_idx = np.arange(rows.shape[1]) * len(size) + (
        np.arange(len(size)) - starts * len(size)
    ).repeat(size)
    return gain.reshape(len(labels), -1).take(flat_idx, axis=1).astype(float)


class LabelBucketHistogram:
    """Sums by label bucket for both sides of the split after every bin, for each feature in ``bins``.

    The absolute deviation from the median is the sum of all labels minus twice the sum of the lower half. Only
    the bucket containing the median lies partly in that half, and its mean gives an upper bound on the gain.
    Only splits whose bound reaches a known gain are evaluated exactly, using the rows of that bucket.
    """

    def __init__(
        self,
        size: np.ndarray,
        rows: np.ndarray,
        medians: np.ndarray,
        bins: np.ndarray,
        n_bins: int,
    ):
        starts = size.cumsum() - size
        n_buckets = min(
            math.ceil((size.mean() / 2) ** 0.5), _MAX_LABEL_BUCKETS, size.min()
        )
        self._weight = rows[0]
        self._label = rows[1] - medians.repeat(size)
        self._bins = bins
        self._bounds = starts + size * np.arange(n_buckets + 1)[:, None] // n_buckets
        self._lengths = self._bounds[1:] - self._bounds[:-1]
        self._shape = (n_bins, len(bins), len(size))

        # Pack the weight into the high bits and the row count into the low bits.
        bits = int(size.max()).bit_length()
        weighted_label = self._weight * self._label
        dtype = (
            np.int32
            if np.add.reduceat(self._weight, starts).max() < 2 ** (30 - bits)
            else np.int64
        )
        packed, sums = self._tables(
            (self._weight << bits | 1).astype(dtype), weighted_label
        )
        total_weight = packed[:, -1] >> bits
        self._n_rows = packed[:, -1] & (1 << bits) - 1
        in_lower_half = packed[:, 1:-1] < ((total_weight >> 1) + 1 << bits)[:, None]
        self._middle = in_lower_half.view(np.uint8).sum(axis=1, dtype=np.uint8)

        n_splits = packed.shape[2]
        flat_idx = self._middle * np.intp(n_splits) + np.arange(n_splits)
        flat_idx[1] += packed[0].size
        (packed_start, packed_end), (sum_start, sum_end) = (
            [
                table.ravel()[offset:].take(flat_idx, mode="wrap")
                for offset in (0, n_splits)
            ]
            for table in (packed, sums)
        )
        self._wanted = total_weight - 2 * (packed_start >> bits)
        lower_half_sum = np.add.reduceat(np.minimum(weighted_label, 0), starts)
        self._certain = (
            2
            * (
                (sum_start[0] + sum_start[1]).reshape(-1, len(size)) - lower_half_sum
            ).ravel()
        )
        bucket_gain = (sum_end - sum_start).astype(float)
        bucket_gain *= self._wanted / np.maximum(packed_end - packed_start >> bits, 1)
        # Pad the upper bound by more than any rounding error.
        self._most = (
            self._certain
            + bucket_gain[0]
            + bucket_gain[1]
            + 1e-12 * (abs(bucket_gain[0]) + abs(bucket_gain[1]))
        )

    def n_left(self) -> np.ndarray:
        """Return the left-side row count of each split per feature, ordered by node and then by bin."""
        return self._by_line(self._n_rows[0])

    def gains(self, min_leaf: int, by_line: bool) -> np.ndarray:
        """Return the split gains in the same layout as :meth:`n_left`.

        Splits that cannot be the best for their node, or for their node and feature if ``by_line`` is set, get 0.
        """
        (n_bins, n_features, n_nodes), n_left = self._shape, self._n_rows[0]
        valid = np.minimum(*self._n_rows) >= min_leaf
        stride = n_features * n_nodes
        # Deduplicate splits separated only by empty bins, keeping the last.
        valid[:-stride] &= n_left[:-stride] != n_left[stride:]
        upper_bound = (self._most * valid).reshape(-1, stride if by_line else n_nodes)
        top_splits = upper_bound.argmax(axis=0) * upper_bound.shape[1] + np.arange(
            upper_bound.shape[1]
        )
        gain = np.zeros(upper_bound.size)
        gain[top_splits], upper_bound.ravel()[top_splits] = (
            self._exact(top_splits) * valid[top_splits],
            0,
        )
        candidates = np.flatnonzero(
            upper_bound >= np.maximum(gain[top_splits], 1) * (1 - TIE_TOLERANCE)
        )
        for start in range(
            0, len(candidates), batch_size := _ROWS_PER_BATCH // self._lengths.max() + 1
        ):
            gain[candidates[start : start + batch_size]] = self._exact(
                candidates[start : start + batch_size]
            )
        return self._by_line(gain)

    def _by_line(self, split_values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(split_values.reshape(self._shape[0], -1).T).reshape(
            self._shape[1], -1
        )

    def _tables(self, *row_stats: np.ndarray) -> list[np.ndarray]:
        """Build a (side, bucket boundary, split) table per statistic, summing that side's rows below the boundary."""
        (n_bins, n_features, n_nodes), n_bounds, n_splits = (
            self._shape,
            len(self._bounds),
            math.prod(self._shape),
        )
        tables = [np.empty((2, n_bounds, n_splits), stat.dtype) for stat in row_stats]
        base_idx = (
            np.arange(1, n_bounds) * n_splits + np.arange(n_nodes)[:, None]
        ).repeat(self._lengths.T.ravel())
        cells = [
            base_idx + bins.astype(np.int32) * (n_features * n_nodes)
            for bins in self._bins
        ]
        for (left, right), stat in zip(tables, row_stats):
            left[:] = 0
            for feature, cell_idx in enumerate(cells):
                np.add.at(left.ravel()[feature * n_nodes :], cell_idx, stat)
            left = _cumsum_in_place(
                _cumsum_in_place(left, 0).reshape(n_bounds, n_bins, -1), 1
            )
            np.subtract(left[:, -1:], left, out=right.reshape(left.shape))
        return tables

    def _exact(self, splits: np.ndarray) -> np.ndarray:
        split_bin, feature, node = np.unravel_index(
            np.concatenate([splits, splits]), self._shape
        )
        bucket = self._middle[:, splits].ravel()
        length = self._lengths[bucket, node]
        starts = length.cumsum() - length
        row_idx = (self._bounds[bucket, node] - starts).repeat(length) + np.arange(
            length.sum()
        )
        side_mask = self._bins.take(
            row_idx + (feature * self._bins.shape[1]).repeat(length)
        ) > split_bin.repeat(length)
        side_mask[: starts[len(splits)]] ^= True
        weight = 2 * self._weight.take(row_idx) * side_mask
        weight_before = weight.cumsum() - weight
        remaining = (self._wanted[:, splits].ravel() + weight_before[starts]).repeat(
            length
        ) - weight_before
        bucket_gain = np.add.reduceat(
            np.minimum(np.maximum(remaining, 0), weight) * self._label.take(row_idx),
            starts,
        )
        return (
            self._certain[splits]
            + bucket_gain[: len(splits)]
            + bucket_gain[len(splits) :]
        )


def _cumsum_in_place(table: np.ndarray, axis: int) -> np.ndarray:
    """Compute a cumulative sum in place. Adding slices is several times faster than ``cumsum`` unless they are short."""
    if table.shape[-1] < 24:
        return table.cumsum(axis, table.dtype, table)
    for previous, current in pairwise(table.swapaxes(0, axis)):
        current += previous
    return table
