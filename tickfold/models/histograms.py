"""Find splits for open upper-tree nodes from histograms computed per task and aggregated by Spark.

If a parent already has a histogram for a feature, the larger child's is derived by histogram
subtraction: the parent's histogram minus the smaller child's.

Absolute error needs the median on both sides of every threshold, which a fixed histogram cannot provide.
For that criterion, rows are also bucketed by label, which bounds the gain of every split. Buckets that
contain a median of the node, or of a split that could still be the best, are refined on each pass until their labels
are known. The resulting split and node value exactly match those computed directly from the node's rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickfold.kernels.medians import TIE_TOLERANCE
from tickfold.kernels.packing import BitPacking
from tickfold.kernels.trees import SplitRules, TreeLevel, tally
from tickfold.models.binning import Binning
from tickfold.models.crowns import (
    FENCE_DTYPE,
    OPEN,
    RETRIED,
    SETTLED,
    UpperTrees,
    get_bootstrap_draws,
)

# Number of sub-buckets that each refinement divides a label bucket into.
_N_PARTS = 64


class HistogramResult(NamedTuple):
    """The result of evaluating the histograms of a set of nodes.

    Attributes:
        findings: Split results for the resolved nodes.
        fences: New label bucket boundaries for the unresolved nodes.
        inheritance: Cells retained for histogram subtraction in the next pass.
    """

    findings: np.ndarray
    fences: np.ndarray
    inheritance: np.ndarray


class HistogramPass:
    """One histogram pass over the open upper-tree nodes. Cells are indexed by node, feature, label bucket and bin."""

    def __init__(self, upper_trees: UpperTrees, growth: SplitRules, binning: Binning):
        self._crown = upper_trees
        self._growth = growth
        self._binning = binning
        self._by_median = growth.settings.criterion == "absolute_error"
        self.layout = np.dtype(
            [("cell", "i8"), ("sums", "i8", (binning.n_targets + 2,))]
        )
        int_fields = [
            (name, "i8")
            for name in ("node", "size", "n_left", "feature", "cut", "retry")
        ]
        self.finding = np.dtype([*int_fields, ("value", "f8", (binning.n_targets,))])

        n_nodes = len(upper_trees.keys)
        n_features = len(binning.edges)
        levels = (
            growth.responses(binning.levels) if self._by_median else np.zeros(0, int)
        )
        self._common_fences = np.union1d(levels, levels + 1)
        self._n_brackets = (
            1
            + len(self._common_fences)
            + np.bincount(upper_trees.fences["node"], minlength=n_nodes)
        )
        self._shape = (n_nodes, n_features, self._n_brackets.max(), growth.n_bins)

        self._draws = growth.features(upper_trees.keys).argsort(axis=1)
        self._first = self._draws < growth.settings.features_per_split(n_features)
        self._wanted = upper_trees.state[:, None] == np.where(
            self._first, OPEN, RETRIED
        )
        self._parent, self._heir = upper_trees.parents_and_heirs()
        # A parent's latest histograms cover the feature subset (initial or retry) in which its split was found.
        in_parent = (
            self._first
            == self._first[np.arange(n_nodes), upper_trees.trees.feature, None]
        )[self._parent]
        can_subtract = (
            (self._heir[self._parent] == np.arange(n_nodes))
            & (upper_trees.state == OPEN)
            & (not self._by_median)
        )
        self._derived = self._wanted & in_parent & can_subtract[:, None]
        needed_by_sibling = (
            self._derived[self._heir[self._parent]]
            & (upper_trees.trees.depth > 0)[:, None]
        )
        self.counted = (self._wanted | needed_by_sibling) & ~self._derived

    def of_rows(self, x: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the non-empty cells (count, weight and response sums) for packed training ``rows`` with bins ``x``."""
        rules = self._growth
        targets = self._binning.targets(rows["label"])
        columns = np.ascontiguousarray(x.T)
        node_assignments = self._crown.arrivals(
            columns.T, self.counted.any(axis=1), get_bootstrap_draws(rules, rows)
        )
        responses = rules.responses(targets)
        for nodes, row_indices, weight in node_assignments:
            labels, starts = responses.take(row_indices, axis=1), np.flatnonzero(
                np.diff(nodes, prepend=-1) != 0
            )
            row_stats = [np.ones_like(weight), weight, *(weight * labels)]
            packing = BitPacking(
                row_stats, [np.add.reduceat(stat, starts).max() for stat in row_stats]
            )
            words = packing.words(row_stats)
            cell_ids = []
            sums = []
            bucket_offsets = (
                self._brackets(nodes, labels[0]) * rules.n_bins
                if self._by_median
                else None
            )
            for node, node_slice in zip(
                nodes[starts], map(slice, starts, [*starts[1:], None])
            ):
                features = np.flatnonzero(self.counted[node])
                histograms = np.zeros(
                    (len(words), len(features), self._n_brackets[node] * rules.n_bins),
                    np.int64,
                )
                for feature_index, feature in enumerate(features):
                    bins = (
                        columns[feature].take(row_indices[node_slice]).astype(np.intp)
                    )
                    row_cells = (
                        bucket_offsets[node_slice] + bins if self._by_median else bins
                    )
                    for histogram, word in zip(
                        histograms[:, feature_index], words[:, node_slice]
                    ):
                        np.add.at(histogram, row_cells, word)
                feature_indices, cells = np.nonzero(histograms[0])
                multi_index = (
                    node,
                    features[feature_indices],
                    *np.divmod(cells, rules.n_bins),
                )
                cell_ids.append(np.ravel_multi_index(multi_index, self._shape))
                sums.append(histograms[:, feature_indices, cells])
            yield self._cells(np.concatenate(cell_ids), packing.lines(np.hstack(sums)))

    def families(self, cells: np.ndarray) -> np.ndarray:
        """Return each cell's aggregation key, which groups siblings with their parent's retained cells."""
        node = np.unravel_index(cells["cell"], self._shape)[0]
        return 2 * self._parent[node] + (self._parent[node] == node)

    def heirs_families(self, retained_cells: np.ndarray) -> np.ndarray:
        """Return the aggregation keys of retained cells for the next pass; see :meth:`families`."""
        return 2 * np.unravel_index(retained_cells["cell"], self._shape)[0]

    def merged(self, *partials: np.ndarray) -> np.ndarray:
        """Sum partial histograms by cell ID and return the non-empty cells in ascending order."""
        cells = np.concatenate([np.zeros(0, self.layout), *partials])
        cells = self._cells(
            *tally(cells["cell"], np.prod(self._shape), list(cells["sums"].T))
        )
        return cells[cells["sums"][:, 0] > 0]

    def verdict(self, cells: np.ndarray) -> HistogramResult:
        """Evaluate splits for groups of siblings. ``cells`` must contain all the merged cells of each group."""
        cells = self._completed(cells)
        node = np.unravel_index(cells["cell"], self._shape)[0]
        boundaries = np.zeros(0, FENCE_DTYPE)
        for node_id in np.unique(node) if self._by_median else ():
            boundaries = np.concatenate(
                [boundaries, self._closer_fences(node_id, cells[node == node_id])]
            )
        resolved_cells = cells[~np.isin(node, boundaries["node"])]
        splits = (
            self._findings(resolved_cells)
            if len(resolved_cells)
            else np.zeros(0, self.finding)
        )
        retain_mask = np.isin(node, splits["node"][splits["n_left"] > 0]) & (
            not self._by_median
        )
        return HistogramResult(splits, boundaries, cells[retain_mask])

    def _completed(self, cells: np.ndarray) -> np.ndarray:
        """Return the cells needed by open nodes, deriving those of larger siblings by histogram subtraction."""
        node, feature, *bucket_and_bin = np.unravel_index(cells["cell"], self._shape)
        is_parent = self._crown.state[node] == SETTLED
        larger_child = self._heir[np.where(is_parent, node, self._parent[node])]
        source_indices = np.flatnonzero(
            (larger_child >= 0) & self._derived[larger_child, feature]
        )
        cell_ids = np.ravel_multi_index(
            [
                coord[source_indices]
                for coord in (larger_child, feature, *bucket_and_bin)
            ],
            self._shape,
        )
        signed_sums = cells["sums"][source_indices].T * np.where(
            is_parent[source_indices], 1, -1
        )
        return self.merged(
            cells[self._wanted[node, feature]], self._cells(cell_ids, list(signed_sums))
        )

    def _findings(self, cells: np.ndarray) -> np.ndarray:
        """Compute each node's size, value and best split, given all its cells. ``n_left`` is 0 if there is no split."""
        upper_trees = self._crown
        rules = self._growth
        n_features = self._shape[1]
        node, feature, _, bins = np.unravel_index(cells["cell"], self._shape)
        node_feature_key = node * n_features + self._draws[node, feature]
        order = np.lexsort(
            (cells["sums"][:, 2] // cells["sums"][:, 1], node_feature_key)
        )
        _, starts, sizes = np.unique(
            node_feature_key[order], return_index=True, return_counts=True
        )
        node = node[order[starts]]
        feature = feature[order[starts]]
        bins = bins[order]
        sums = cells["sums"][order].T

        counts = sums[0]
        level = TreeLevel(sizes, np.arange(len(cells)), np.ascontiguousarray(sums[1:]))
        totals = level.totals(level.amounts)
        n_rows = level.totals(counts)
        gain, threshold = rules.best_cuts(level, totals, bins, counts)
        can_split = rules.may_split(n_rows, upper_trees.trees.depth[node], totals)
        is_retry = ~self._first[node, feature]
        gain = can_split * np.where(is_retry, gain > 0, gain)

        splits = np.zeros(len(node), self.finding)
        splits["node"], splits["size"], splits["feature"], splits["cut"] = (
            node,
            n_rows,
            feature,
            threshold,
        )
        splits["n_left"] = (gain > 0) * level.totals(
            counts * (bins <= level.per_row(threshold))
        )
        splits["retry"] = (
            can_split & (gain == 0) & ~is_retry & ~self._first[node].all(axis=1)
        )
        splits["value"] = self._binning.summable(rules.values(level, totals))
        gain_order = np.lexsort((-gain, node))
        return splits[gain_order[np.diff(node, prepend=-1) > 0]]

    def _brackets(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each label's bucket index: the number of shared and node-specific boundaries at or below it."""
        node_boundaries = self._crown.fences
        unique_boundaries = np.unique(self._crown.fences["fence"])

        def get_sort_keys(node: np.ndarray, values: np.ndarray) -> np.ndarray:
            return node * (len(unique_boundaries) + 1) + np.searchsorted(
                unique_boundaries, values, "right"
            )

        ranks = np.searchsorted(
            np.sort(get_sort_keys(node_boundaries["node"], node_boundaries["fence"])),
            get_sort_keys(nodes, labels),
            "right",
        )
        node_offsets = np.searchsorted(
            np.sort(node_boundaries["node"]), np.arange(self._shape[0])
        )
        return (
            np.searchsorted(self._common_fences, labels, "right")
            + ranks
            - node_offsets[nodes]
        )

    def _closer_fences(self, node: int, cells: np.ndarray) -> np.ndarray:
        """Return new boundaries for the buckets in which a required median is still unknown.

        The result is empty if the node can already be resolved.
        """
        upper_trees, rules = self._crown, self._growth
        _, feature, bucket, bins = np.unravel_index(cells["cell"], self._shape)
        boundaries = np.sort(
            np.append(
                self._common_fences,
                upper_trees.fences["fence"][upper_trees.fences["node"] == node],
            )
        )
        (nonempty_buckets, bucket), (features, feature_index) = (
            np.unique(coord, return_inverse=True) for coord in (bucket, feature)
        )
        histograms = np.zeros(
            (3, len(features), rules.n_bins, len(nonempty_buckets)), np.int64
        )
        histograms[:, feature_index, bins, bucket] = cells["sums"].T
        low = boundaries[nonempty_buckets - 1]
        width = boundaries[nonempty_buckets] - boundaries[nonempty_buckets - 1]
        # A bucket's labels are known exactly if it spans a single value, or if each cell has at most one row.
        label_error = np.where(
            (width > 1) & (histograms[0].max(axis=(0, 1)) > 1), width + 2.0, 0.0
        )

        left = histograms.cumsum(axis=2)
        right, (n_rows, weight, label_sum) = left[:, :, -1:] - left, left[:, 0, -1]
        required_buckets = np.searchsorted(
            weight.cumsum(), [(weight.sum() - 1) // 2, weight.sum() // 2], "right"
        )
        if rules.may_split(n_rows.sum(), upper_trees.trees.depth[node], None):
            median_buckets, deviations, error_bounds = _deviations(
                *np.stack([left, right], axis=1)[1:], label_error
            )
            gain = _deviations(weight, label_sum, label_error)[1] - deviations.sum(
                axis=0
            )
            gain_error = error_bounds.sum(axis=0)
            gain[
                np.minimum(left[0].sum(axis=-1), right[0].sum(axis=-1))
                < rules.settings.min_leaf
            ] = -np.inf
            # A retried node uses the first feature with any valid split, so its best gain is bounded per feature.
            gain_lower_bound = (gain - gain_error).max(
                axis=1 if upper_trees.state[node] == RETRIED else None, keepdims=True
            )
            required_buckets = np.append(
                required_buckets,
                median_buckets[
                    :,
                    gain + gain_error >= gain_lower_bound.clip(0) * (1 - TIE_TOLERANCE),
                ],
            )
        unresolved = np.unique(required_buckets[label_error[required_buckets] > 0])

        # Two boundaries around the mean resolve a bucket of identical labels in one pass.
        uniform_boundaries = low[unresolved, None] + -(
            -width[unresolved, None] // _N_PARTS
        ) * np.arange(1, _N_PARTS)
        new_boundaries = np.hstack(
            [
                uniform_boundaries,
                label_sum[unresolved, None] // weight[unresolved, None] + [0, 1],
            ]
        )
        new_boundaries = np.setdiff1d(
            new_boundaries[new_boundaries < (low + width)[unresolved, None]], boundaries
        )
        return np.rec.fromarrays(
            [np.full(len(new_boundaries), node), new_boundaries], FENCE_DTYPE
        )

    def _cells(self, cell_ids: np.ndarray, sums: list[np.ndarray]) -> np.ndarray:
        cells = np.empty(len(cell_ids), self.layout)
        cells["cell"], cells["sums"] = cell_ids, np.column_stack(sums)
        return cells


def _deviations(
    weight: np.ndarray, label_sum: np.ndarray, label_error: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the median's bucket, the absolute deviation and its error bound, from per-bucket sums on the last axis.

    Labels outside the median's bucket contribute only through their sum. Each label inside it may be off
    by up to ``label_error``.
    """
    total_weight = weight.sum(axis=-1, keepdims=True)
    cum_weight = weight.cumsum(axis=-1)
    median_bucket = (cum_weight > total_weight // 2).argmax(axis=-1)
    lower_half_fraction = np.clip(
        total_weight / 2 - (cum_weight - weight), 0, weight
    ) / np.maximum(weight, 1)
    error_bound = np.take_along_axis(
        weight * label_error, median_bucket[..., None], axis=-1
    )[..., 0] + 1e-12 * label_sum.sum(axis=-1)
    return (
        median_bucket,
        (label_sum * (1 - 2 * lower_half_fraction)).sum(axis=-1),
        error_bound,
    )
