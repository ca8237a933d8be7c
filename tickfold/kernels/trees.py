"""Random forest decision trees trained on a single bounded block of rows.

MLlib's random forest fits one model per DataFrame and supports neither a minimum split size nor an
absolute-error criterion. These trees are for cases where Spark runs many small fits in parallel. All
trees in a batch are grown together, many nodes at a time, from integer histograms of binned features.
A node's random choices and its children's keys are derived from its own key, so its split is
deterministic regardless of where or when its histograms are aggregated.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from tickfold.kernels import medians
from tickfold.kernels.hashing import scramble
from tickfold.kernels.packing import BitPacking

CLASS_CRITERIA = ("gini", "entropy")
VALUE_CRITERIA = ("squared_error", "absolute_error")
_FEATURE_RULES = {"sqrt": math.sqrt, "log2": math.log2, "all": int}
# Values are rounded to this many bits before binning, so floating-point noise cannot change a tree's structure.
_SIGNIFICANT_BITS = 26
# Approximate number of candidate splits per batch of nodes, chosen to fit in the CPU cache.
_SLAB = 2**16
# Batch capacity used by one row, measured in candidate splits.
_ROW_COST = 2
# Node size bucket boundaries for absolute error: exhaustive median search, then label bucket histograms.
_TRIED_SIZES = (8, 14, 22, 32)
_BRACKETED_SIZES = (64, 256, 2048)
# Number of levels to traverse before filtering out rows that have reached a leaf.
_NODE_STRIDE = 4
# Index of the distinct row count in the packed amounts. The weight precedes it and the responses follow it.
_COUNT = 1


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Row counts refer to distinct rows, ignoring bootstrap duplicates.

    Attributes:
        min_split: Minimum number of rows required to split a node.
        min_leaf: Minimum number of rows on each side of a split.
        max_features: Number of features considered per split: 'sqrt' or 'log2' of the feature count, or 'all'.
    """

    criterion: str = "gini"
    n_trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    max_features: str = "sqrt"
    bootstrap: bool = True

    def __post_init__(self):
        if (
            self.criterion not in CLASS_CRITERIA + VALUE_CRITERIA
            or self.max_features not in _FEATURE_RULES
        ):
            raise ValueError(f"unknown criterion or feature rule in {self}")
        if self.n_trees < 1 or self.min_split < 2 or self.min_leaf < 1:
            raise ValueError(
                "a forest needs a tree, two rows to split and one row per leaf"
            )

    def features_per_split(self, n_features: int) -> int:
        """Return the number of features considered per split."""
        return max(1, int(_FEATURE_RULES[self.max_features](n_features)))

    def depth_limit(self) -> float:
        """Return the maximum depth, or infinity if unlimited."""
        return math.inf if self.max_depth is None else self.max_depth

    def least_splittable(self) -> int:
        """Return the minimum number of rows required to split a node."""
        return max(self.min_split, 2 * self.min_leaf)


class Trees(NamedTuple):
    """Node arrays for multiple trees, stored in level order with the roots first.

    A row goes to ``left`` if its ``feature`` is at most ``threshold``, and to ``right``
    otherwise. A leaf points to itself. ``value`` has one column per target.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    size: np.ndarray
    depth: np.ndarray

    def is_leaf(self) -> np.ndarray:
        """Return a boolean mask of the leaf nodes."""
        return self.left == self.right

    def leaves(self, x: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf indices for ``x`` with shape (roots, rows). Uses all ``roots`` by default."""
        roots = np.flatnonzero(self.depth == 0) if roots is None else roots
        leaf_ids = self.descend(
            x, np.tile(np.arange(len(x)), len(roots)), np.repeat(roots, len(x))
        )
        return leaf_ids.reshape(len(roots), len(x))

    def descend(self, x: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of the given ``rows`` of ``x``, starting from its entry in ``nodes``."""
        children = np.column_stack([self.left, self.right]).ravel()
        is_internal = ~self.is_leaf()
        flat_x = x.ravel()
        leaf_ids = nodes.copy()
        step = _SLAB // 4
        for start in range(0, len(nodes), step):
            node = nodes[start : start + step]
            positions = np.arange(start, start + len(node))
            row_start = rows[start : start + step] * x.shape[1]
            while len(active := is_internal.take(node).nonzero()[0]):
                positions = positions.take(active)
                row_start = row_start.take(active)
                node = node.take(active)
                for _ in range(_NODE_STRIDE):
                    goes_right = flat_x.take(
                        row_start + self.feature.take(node)
                    ) > self.threshold.take(node)
                    node = children.take(node + node + goes_right)
                leaf_ids[positions] = node
        return leaf_ids

    def pruned(self, max_depth: int | None, min_split: int) -> np.ndarray:
        """Map each node to itself or, if the stricter limits prune it, to the ancestor that becomes a leaf."""
        at_limit = (self.size < min_split) | (
            self.depth >= (math.inf if max_depth is None else max_depth)
        )
        to_prune = np.flatnonzero(at_limit & ~self.is_leaf())
        to_prune = to_prune[np.argsort(self.depth[to_prune], kind="stable")]
        node_map = np.arange(len(self.left))
        for level in np.split(
            to_prune, np.flatnonzero(np.diff(self.depth[to_prune])) + 1
        ):
            node_map[self.left[level]] = node_map[self.right[level]] = node_map[level]
        return node_map

    def stops(
        self, nodes: np.ndarray, limits: Sequence[tuple[int | None, int]]
    ) -> list[np.ndarray]:
        """Map ``nodes`` as in :meth:`pruned` for each (max_depth, min_split) pair.

        A row stops at the first limit it reaches, so each distinct limit is evaluated only once.
        """
        depths, sizes = map(set, zip(*limits))
        by_depth = {
            depth: nodes if depth is None else self.pruned(depth, 0)[nodes]
            for depth in depths
        }
        by_size = {size: self.pruned(None, size)[nodes] for size in sizes}
        return [np.minimum(by_depth[depth], by_size[size]) for depth, size in limits]

    def rooted_at(self, roots: np.ndarray) -> Trees:
        """Extract the subtrees at ``roots``, reindexed in level order."""
        levels, is_internal = [roots], ~self.is_leaf()
        while len(parents := levels[-1].compress(is_internal[levels[-1]])):
            levels.append(np.concatenate([self.left[parents], self.right[parents]]))
        order = np.concatenate(levels)
        new_index = np.zeros(len(is_internal), int)
        new_index[order] = np.arange(len(order))
        subtrees = Trees(*(field.take(order, axis=0) for field in self))
        return subtrees._replace(
            left=new_index[subtrees.left], right=new_index[subtrees.right]
        )


class BinnedFeatures(NamedTuple):
    """Binned features in two layouts: column-major for large nodes and row-major for small nodes."""

    by_row: np.ndarray
    by_feature: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray | BinnedFeatures) -> BinnedFeatures:
        """Build both layouts from a (rows, features) matrix, or return an existing instance unchanged."""
        return (
            x
            if isinstance(x, cls)
            else cls(np.ascontiguousarray(x), blocked_transpose(x))
        )


class TreeLevel(NamedTuple):
    """The in-bag rows of one tree level, grouped by node, with ``size`` rows per node.

    ``amounts[0]`` holds each row's weight (the number of times it was sampled), and ``amounts[1:]``
    holds its weighted responses.
    """

    size: np.ndarray
    row: np.ndarray
    amounts: np.ndarray

    def starts(self) -> np.ndarray:
        return self.size.cumsum() - self.size

    def per_row(self, node_values: np.ndarray) -> np.ndarray:
        return node_values.repeat(self.size, axis=-1)

    def totals(self, row_values: np.ndarray) -> np.ndarray:
        return np.diff(
            row_values.cumsum(axis=-1).take(self.size.cumsum() - 1, axis=-1), prepend=0
        )

    def only(self, mask: np.ndarray) -> TreeLevel:
        return (
            self
            if mask.all()
            else self._rearranged(self.size[mask], np.flatnonzero(self.per_row(mask)))
        )

    def children(self, goes_right: np.ndarray) -> TreeLevel:
        """Partition the rows into the next level, with all left children before all right children."""
        n_right = self.totals(goes_right)
        order = np.concatenate(
            [np.flatnonzero(~goes_right), np.flatnonzero(goes_right)]
        )
        return self._rearranged(np.concatenate([self.size - n_right, n_right]), order)

    def parted(self, n_nodes: int) -> tuple[TreeLevel, TreeLevel]:
        """Split the level into the first ``n_nodes`` nodes and the remainder."""
        n_rows = self.size[:n_nodes].sum()
        head = TreeLevel(
            self.size[:n_nodes], self.row[:n_rows], self.amounts[:, :n_rows]
        )
        return head, TreeLevel(
            self.size[n_nodes:], self.row[n_rows:], self.amounts[:, n_rows:]
        )

    def _rearranged(self, size: np.ndarray, order: np.ndarray) -> TreeLevel:
        return TreeLevel(
            size,
            self.row.take(order, mode="wrap"),
            self.amounts.take(order, axis=1, mode="wrap"),
        )


class SplitRules(NamedTuple):
    """Rules for computing a node's value and best split from its rows.

    Targets are a single vector for regression, or a 0/1 indicator vector for each class except the first.
    They are quantized to integer multiples of ``unit`` from ``origin``, so sums are exact in any order. Each
    node uses a precomputed feature permutation from ``orders``, which is cheaper than shuffling per node.
    """

    settings: ForestSettings
    n_bins: int
    orders: np.ndarray
    origin: float
    unit: float

    @classmethod
    def of(
        cls,
        settings: ForestSettings,
        edges: np.ndarray,
        labels: tuple[float, float],
        n_rows: int,
        seed: int,
    ) -> SplitRules:
        """Build rules from bin ``edges`` and a label range, using the finest unit that keeps sums from overflowing."""
        orders = (
            np.random.default_rng(seed)
            .random((1024, len(edges)))
            .argsort(axis=1)
            .astype(np.int32)
        )
        if settings.criterion in CLASS_CRITERIA:
            return cls(settings, edges.shape[1], orders, 0.0, 1.0)
        unit = (labels[1] - labels[0]) / 2 ** (58 - n_rows.bit_length())
        return cls(settings, edges.shape[1], orders, labels[0], unit or 1.0)

    def responses(self, targets: np.ndarray) -> np.ndarray:
        """Quantize targets to integer units."""
        return np.rint((targets - self.origin) / self.unit).astype(np.int64)

    def amounts(
        self, targets: np.ndarray, row: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Stack the weights and weighted responses of the sampled rows for a :class:`TreeLevel`."""
        return np.vstack([weight, weight * self.responses(targets).take(row, axis=1)])

    def features(self, keys: np.ndarray) -> np.ndarray:
        """Return the feature permutation for each node key."""
        return self.orders[keys >> 54]

    def means(self, totals: np.ndarray) -> np.ndarray:
        """Return the mean targets of each node."""
        return (self.origin + self.unit * totals[1:] / totals[0]).T

    def values(self, level: TreeLevel, totals: np.ndarray) -> np.ndarray:
        """Return each node's mean targets, or the median for absolute error (requires ascending targets per node)."""
        if self.settings.criterion != "absolute_error":
            return self.means(totals)
        (weight, amount), offsets = level.amounts, totals[0].cumsum() - totals[0]
        median_idx = np.searchsorted(
            weight.cumsum(),
            offsets + np.stack([totals[0] - 1, totals[0]]) // 2,
            "right",
        )
        return (
            self.origin
            + self.unit
            * (amount[median_idx] // weight[median_idx]).mean(axis=0)[:, None]
        )

    def may_split(
        self, size: np.ndarray, depth: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Return a mask of nodes that satisfy the size and depth limits and, for classification, are impure."""
        eligible = (size >= self.settings.least_splittable()) & (
            depth < self.settings.depth_limit()
        )
        if self.settings.criterion in CLASS_CRITERIA:
            eligible &= (totals[1:].max(axis=0) > 0) & (
                totals[1:].max(axis=0) < totals[0]
            )
        return eligible

    def best_cuts(
        self,
        level: TreeLevel,
        totals: np.ndarray,
        bins: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split score (monotonic in gain, 0 if there is no gain) and threshold bin.

        The level's rows may be histogram cells, each representing ``counts`` input rows.
        """
        settings = self.settings
        n_nodes = len(level.size)
        amounts = list(level.amounts)
        sums = list(totals)
        needs_counts = settings.min_leaf > 1 and settings.bootstrap
        if needs_counts:
            amounts.append(1 if counts is None else counts)
            sums.append(level.size if counts is None else level.totals(counts))
        cell_of_row = level.per_row(np.arange(n_nodes) * self.n_bins) + bins
        cells, histograms = tally(cell_of_row, n_nodes * self.n_bins, amounts)
        node = cells // self.n_bins
        right = [
            total.cumsum()[node] - histogram.cumsum()
            for total, histogram in zip(sums, histograms)
        ]
        left = [total[node] - right_sum for total, right_sum in zip(sums, right)]
        n_rows = (left.pop(), right.pop()) if needs_counts else (left[0], right[0])

        if settings.criterion == "absolute_error":
            allowed = np.minimum(*n_rows) >= settings.min_leaf
            gain = np.zeros(len(cells))
            gain[allowed] = _deviations_removed(
                level, cell_of_row, cells[allowed], node[allowed]
            )
        elif settings.criterion == "entropy":
            gain = (
                _weighted_entropy(totals)[node]
                - _weighted_entropy(left)
                - _weighted_entropy(right)
            )
        else:
            gain = _squared_error_reduction(left, right)
        if settings.min_leaf > 1:
            gain *= np.minimum(*n_rows) >= settings.min_leaf

        # Positive floats sort like their bit patterns, so the low 32 bits can store the cell index.
        best = np.zeros(n_nodes, np.int64)
        np.maximum.at(
            best, node, gain.view(np.int64) & -(1 << 32) | np.arange(len(cells))
        )
        best_idx = best & (1 << 32) - 1
        return (
            best >> 32,
            (cells[best_idx] + cells.take(best_idx + 1, mode="clip") - 1)
            // 2
            % self.n_bins,
        )

    def grow(
        self,
        bins: BinnedFeatures,
        level: TreeLevel,
        keys: np.ndarray,
        depth: np.ndarray,
    ) -> Trees:
        """Grow a tree from each node of ``level``, using bin indices as thresholds."""
        builder_cls = (
            _MedianTreeBuilder
            if self.settings.criterion == "absolute_error"
            else _SumTreeBuilder
        )
        return builder_cls(self, bins, level).trees(keys, depth)

    def regrow(
        self, base: Trees, bins: BinnedFeatures, level: TreeLevel, keys: np.ndarray
    ) -> Trees:
        """Build the same trees as :meth:`grow`, reusing ``base`` trees grown from ``level`` with a smaller min_leaf.

        A best split stays optimal if it also satisfies the stricter limit. The upper splits are therefore
        reused, and a subtree is rebuilt only from the first split that leaves too few rows.
        """
        settings = self.settings
        node_ids = np.arange(len(base.left))
        roots = np.arange(len(keys))
        reusable = ~base.is_leaf() & (
            np.minimum(base.size[base.left], base.size[base.right]) >= settings.min_leaf
        )
        reusable &= (base.size >= settings.min_split) & (
            base.depth < settings.depth_limit()
        )
        nodes, frontier = roots, []
        while len(nodes):
            reused = reusable[nodes]
            frontier.append((nodes[~reused], keys[~reused]))
            nodes = np.append(base.left[nodes[reused]], base.right[nodes[reused]])
            keys = child_keys(keys[reused])
        leaf_ids, keys = map(np.concatenate, zip(*frontier))

        upper = base._replace(
            left=np.where(reusable, base.left, node_ids),
            right=np.where(reusable, base.right, node_ids),
        )
        position = np.zeros(len(node_ids), np.min_scalar_type(len(leaf_ids)))
        position[leaf_ids] = np.arange(len(leaf_ids))
        order = position.take(
            upper.descend(bins.by_row, level.row, level.per_row(roots))
        ).argsort(kind="stable")
        subtrees = self.grow(
            bins,
            level._rearranged(base.size[leaf_ids], order),
            keys,
            base.depth[leaf_ids],
        )

        node_ids[leaf_ids] = len(node_ids) + np.arange(len(leaf_ids))
        upper = upper._replace(left=node_ids[upper.left], right=node_ids[upper.right])
        subtrees = subtrees._replace(
            left=len(node_ids) + subtrees.left, right=len(node_ids) + subtrees.right
        )
        return Trees(*map(np.concatenate, zip(upper, subtrees))).rooted_at(
            node_ids[roots]
        )

    def grow_from_rows(
        self,
        bins: BinnedFeatures,
        level: TreeLevel,
        keys: np.ndarray,
        depth: np.ndarray,
    ) -> Trees:
        """Slow reference implementation of :meth:`grow` that runs :meth:`best_cuts` on all rows, level by level."""
        levels, n_nodes, no_cut = [], 0, self.n_bins - 1
        while width := len(level.size):
            totals = level.totals(level.amounts)
            eligible = self.may_split(level.size, depth, totals)
            feature = np.zeros(width, int)
            cut = np.full(width, no_cut)
            # Median search takes one step per bit of the largest node's size, so bucket the nodes by size.
            buckets = np.searchsorted([16, 64], level.size)
            for mask in (
                eligible & (buckets == bucket) for bucket in range(buckets.max() + 1)
            ):
                orders = self.features(keys[mask])
                feature[mask], cut[mask] = self._best_splits(
                    bins, level.only(mask), totals[:, mask], orders
                )

            splits = cut != no_cut
            left = n_nodes + np.where(
                splits, width + splits.cumsum() - 1, np.arange(width)
            )
            right = left + splits * splits.sum()
            levels.append(
                (
                    feature,
                    cut,
                    left,
                    right,
                    self.values(level, totals),
                    level.size,
                    depth,
                )
            )
            parents = level.only(splits)
            level = parents.children(
                _get_row_bins(bins, parents, feature[splits])
                > parents.per_row(cut[splits])
            )
            keys = child_keys(keys[splits])
            depth = np.tile(depth[splits] + 1, 2)
            n_nodes = n_nodes + width
        return Trees(*map(np.concatenate, zip(*levels)))

    def _best_splits(
        self,
        bins: BinnedFeatures,
        level: TreeLevel,
        totals: np.ndarray,
        orders: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best feature and threshold, searching beyond ``max_features`` until a split is found."""
        n_nodes, n_features = orders.shape
        best = np.zeros(n_nodes, int)
        feature = np.zeros(n_nodes, int)
        cut = np.full(n_nodes, self.n_bins - 1)
        nodes = np.arange(n_nodes)
        for i in range(n_features):
            if i >= self.settings.features_per_split(n_features):
                unsplit = best[nodes] == 0
                level = level.only(unsplit)
                totals = totals[:, unsplit]
                nodes = nodes[unsplit]
            if not len(nodes):
                break
            candidate = orders[nodes, i].astype(np.intp)
            score, threshold = self.best_cuts(
                level, totals, _get_row_bins(bins, level, candidate)
            )
            better = np.flatnonzero(score > best[nodes])
            best[nodes[better]], feature[nodes[better]], cut[nodes[better]] = (
                score[better],
                candidate[better],
                threshold[better],
            )
        return feature, cut


class _NodeBatch(NamedTuple):
    """A batch of nodes numbered in creation order. ``facts`` holds their criterion-specific statistics."""

    number: np.ndarray
    keys: np.ndarray
    depth: np.ndarray
    facts: np.ndarray

    def only(self, selector: np.ndarray | slice) -> _NodeBatch:
        return _NodeBatch(
            self.number[selector],
            self.keys[selector],
            self.depth[selector],
            self.facts[:, selector],
        )


class _PendingNodes:
    """A LIFO queue of similarly sized nodes awaiting split search, with their rows and total ``cost``."""

    def __init__(self):
        self._pieces, self.cost = [], 0

    def add(self, nodes: _NodeBatch, level: TreeLevel, cost: np.ndarray) -> None:
        self._pieces.append((nodes, level, cum_cost := cost.cumsum()))
        self.cost += int(cum_cost[-1])

    def slab(self) -> tuple[_NodeBatch, TreeLevel]:
        """Pop a batch of the most recently added nodes, up to a total cost of about ``_SLAB``."""
        chunks, capacity = [], _SLAB
        while self._pieces and capacity > 0:
            nodes, level, cum_cost = self._pieces.pop()
            n_taken = min(cum_cost.searchsorted(capacity) + 1, len(cum_cost))
            cost = int(cum_cost[n_taken - 1])
            if n_taken < len(cum_cost):
                level, remaining = level.parted(n_taken)
                self._pieces.append(
                    (
                        nodes.only(slice(n_taken, None)),
                        remaining,
                        cum_cost[n_taken:] - cost,
                    )
                )
                nodes = nodes.only(slice(n_taken))
            chunks.append((*nodes, *level))
            capacity, self.cost = capacity - cost, self.cost - cost
        merged = (
            [np.concatenate(parts, axis=-1) for parts in zip(*chunks)]
            if len(chunks) > 1
            else chunks[0]
        )
        return _NodeBatch(*merged[: len(nodes)]), TreeLevel(*merged[len(nodes) :])


class _BatchedTreeBuilder(ABC):
    """Builds trees in batches of similarly sized nodes, newest first, while their rows are still in the CPU cache.

    A node large enough to fill a batch reads entire feature columns. Smaller nodes have their rows' bins
    copied to a contiguous buffer that all their descendants reuse. Rows in leaves are never moved.
    """

    def __init__(
        self,
        growth: SplitRules,
        bins: BinnedFeatures,
        roots: TreeLevel,
        stats: np.ndarray,
        sizes: Sequence[int],
    ):
        """``sizes`` holds the ascending node size bucket boundaries, and ``stats`` the root node statistics."""
        self._growth = growth
        self._all_bins = bins
        self._roots = roots
        self._root_facts = stats
        self._sizes = np.array([*sizes, max(sizes[-1], _SLAB // _ROW_COST)])
        self._waiting = [_PendingNodes() for _ in range(len(self._sizes) + 1)]
        self._copies = np.empty(
            (len(bins.by_feature), len(roots.row)), bins.by_row.dtype
        )
        self._n_copied = 0
        # Ties resolve to the last candidate split, so store the features in reverse order.
        orders = growth.orders.T.astype(np.intp)
        n_first = growth.settings.features_per_split(len(bins.by_feature))
        self._first_features = orders[:n_first][::-1].copy()
        self._spare_features = orders[n_first:][::-1].copy()

    def trees(self, keys: np.ndarray, depth: np.ndarray) -> Trees:
        """Build trees from roots with the given keys and depths."""
        roots = _NodeBatch(np.arange(len(keys)), keys, depth, self._root_facts)
        n_nodes = len(keys)
        splits = []
        created = [(depth, roots.facts)]
        buckets = self._kinds(roots, self._roots.size)
        for bucket in np.unique(buckets[buckets >= 0]):
            self._queue(
                bucket,
                roots.only(buckets == bucket),
                self._roots.only(buckets == bucket),
                copied=False,
            )
        while nonempty := [queue for queue in self._waiting if queue.cost]:
            nodes, level = next(
                (queue for queue in nonempty if queue.cost >= _SLAB), nonempty[-1]
            ).slab()
            feature, cut, left = self._splits(level, nodes.facts, nodes.keys)
            goes_right = self._bins(level, feature) > level.per_row(
                cut.astype(self._copies.dtype)
            )
            stats = self._children(level, nodes.facts, left, goes_right) * (
                cut != self._growth.n_bins - 1
            )
            child_ids = n_nodes + np.arange(2 * len(cut))
            child_depth = np.concatenate([nodes.depth + 1] * 2)
            children = _NodeBatch(
                child_ids,
                child_keys(nodes.keys),
                child_depth,
                stats.reshape(len(stats), -1),
            )
            self._hand_down(children, level, goes_right)
            splits.append(
                np.array([nodes.number, feature, cut, *child_ids.reshape(2, -1)])
            )
            created.append((child_depth, children.facts))
            n_nodes += len(child_ids)
        return self._by_level(
            len(keys),
            splits,
            *(np.concatenate(parts, axis=-1) for parts in zip(*created)),
        )

    @abstractmethod
    def _size(self, stats: np.ndarray) -> np.ndarray:
        """Return the number of distinct rows in each node."""

    @abstractmethod
    def _value(self, stats: np.ndarray) -> np.ndarray:
        """Return each node's value, with one column per target."""

    @abstractmethod
    def _may_split(self, nodes: _NodeBatch, size: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes eligible for splitting."""

    @abstractmethod
    def _cost(self, size: np.ndarray) -> np.ndarray:
        """Return the batch capacity used by one feature's candidate splits, for nodes in the same size bucket."""

    @abstractmethod
    def _children(
        self,
        level: TreeLevel,
        stats: np.ndarray,
        left: np.ndarray,
        goes_right: np.ndarray,
    ) -> np.ndarray:
        """Return child statistics indexed by (statistic, side, parent), given the sums ``left`` of each split."""

    @abstractmethod
    def _weighed(
        self,
        level: TreeLevel,
        stats: np.ndarray,
        features: np.ndarray,
        any_will_do: bool,
    ) -> tuple[np.ndarray | None, np.ndarray, np.ndarray]:
        """Return the preceding bin, left sums and gain (if potentially optimal) for each feature and candidate split.

        There is one candidate after each of a node's rows in bin order, or after every bin if no bins are returned.
        """

    def _kinds(self, nodes: _NodeBatch, size: np.ndarray) -> np.ndarray:
        """Return each node's size bucket index, or -1 for a leaf."""
        return np.where(
            self._may_split(nodes, size), self._sizes.searchsorted(size), -1
        )

    def _is_large(self, level: TreeLevel) -> bool:
        return level.size[0] > self._sizes[-1]

    def _queue(
        self, kind: int, nodes: _NodeBatch, level: TreeLevel, copied: bool
    ) -> None:
        if not copied and not self._is_large(level):
            start, self._n_copied = self._n_copied, self._n_copied + len(level.row)
            self._copies[:, start : self._n_copied] = blocked_transpose(
                self._all_bins.by_row.take(level.row, axis=0)
            )
            level = level._replace(row=np.arange(start, self._n_copied))
        cost = np.maximum(
            len(self._first_features) * self._cost(level.size), _ROW_COST * level.size
        )
        self._waiting[kind].add(nodes, level, cost)

    def _hand_down(
        self, children: _NodeBatch, level: TreeLevel, goes_right: np.ndarray
    ) -> None:
        """Enqueue the ``children`` eligible for splitting. Left children must precede right children."""
        size = self._size(children.facts)
        buckets = self._kinds(children, size)
        # A route encodes a child's size bucket and side. Routes 0 and 1 denote leaves.
        routes = (2 * buckets + 2).astype(np.uint8)
        routes[len(level.size) :] += 1
        counts = np.bincount(routes, minlength=2 * len(self._waiting) + 2).tolist()
        if not any(counts[2:]):
            return
        left, right = routes.reshape(2, -1)
        row_routes = level.per_row(left) + goes_right.view(np.uint8) * level.per_row(
            right - left
        )
        row_order = np.concatenate(
            [
                (row_routes == route).nonzero()[0]
                for route in range(2, len(counts))
                if counts[route]
            ]
        )
        order = routes.argsort(kind="stable")[counts[0] + counts[1] :]
        remaining = level._rearranged(size[order], row_order)
        for bucket, n_nodes in enumerate(map(sum, zip(counts[2::2], counts[3::2]))):
            if n_nodes:
                bucket_level, remaining = remaining.parted(n_nodes)
                self._queue(
                    bucket,
                    children.only(order[:n_nodes]),
                    bucket_level,
                    copied=not self._is_large(level),
                )
                order = order[n_nodes:]

    def _by_level(
        self,
        n_roots: int,
        splits: list[np.ndarray],
        depth: np.ndarray,
        stats: np.ndarray,
    ) -> Trees:
        """Assemble the recorded splits into trees indexed in level order."""
        no_cut = self._growth.n_bins - 1
        table = np.zeros((4, len(depth)), int)
        feature, cut, left, right = table
        cut[:] = no_cut
        for batch in splits:
            table[:, batch[0]] = batch[1:]
        levels = [np.arange(n_roots)]
        while len(parents := levels[-1].compress(cut[levels[-1]] != no_cut)):
            levels.append(np.concatenate([left[parents], right[parents]]))
        order = np.concatenate(levels)
        new_index = np.zeros(len(depth), int)
        new_index[order] = node_ids = np.arange(len(order))
        (feature, cut, *children), stats = table.take(order, axis=1), stats.take(
            order, axis=1
        )
        left, right = (
            np.where(cut == no_cut, node_ids, new_index[child]) for child in children
        )
        return Trees(
            feature.copy(),
            cut.copy(),
            left,
            right,
            self._value(stats),
            self._size(stats),
            depth[order],
        )

    def _bins(self, level: TreeLevel, features: np.ndarray) -> np.ndarray:
        if self._is_large(level):
            return self._all_bins.by_feature[features.item()].take(
                level.row, mode="wrap"
            )
        indices = level.per_row(features * self._copies.shape[1])
        indices += level.row
        return self._copies.take(indices, mode="wrap")

    def _splits(
        self, level: TreeLevel, stats: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best feature, threshold and left sums, falling back to the next feature that splits it."""
        order = (keys >> 54).astype(np.intp)
        feature, cut, left = self._search(
            level, stats, self._first_features.take(order, axis=1)
        )
        unsplit = cut == self._growth.n_bins - 1
        if len(self._spare_features) and unsplit.any():
            retry_args = (
                level.only(unsplit),
                stats[:, unsplit],
                self._spare_features.take(order[unsplit], axis=1),
            )
            feature[unsplit], cut[unsplit], left[:, unsplit] = self._search(
                *retry_args, any_will_do=True
            )
        return feature, cut, left

    def _search(
        self,
        level: TreeLevel,
        stats: np.ndarray,
        features: np.ndarray,
        any_will_do: bool = False,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search multiple ``features`` at once for the best splits of nodes in the same size bucket."""
        n_bins = self._growth.n_bins
        nodes = np.arange(len(level.size))
        bins, left, gain = self._weighed(level, stats, features, any_will_do)
        starts = nodes * n_bins if bins is None else level.starts()
        if bins is not None:
            gain[:, :-1] *= bins[:, :-1] != bins[:, 1:]

        # Positive floats sort like their bit patterns, so the low 32 bits can store the candidate index.
        scores = gain.view(np.int64)
        scores &= -(1 << 32)
        scores |= np.arange(scores.size).reshape(scores.shape)
        if any_will_do:
            best = np.maximum.reduceat(scores, starts, axis=1)[::-1]
            best = best[(best >> 32 > 0).argmax(axis=0), nodes]
        else:
            best = np.maximum.reduceat(scores.max(axis=0), starts)
        best_idx = best & (1 << 32) - 1
        best_left = left.reshape(len(left), -1).take(best_idx, axis=1)
        if bins is None:
            histogram_idx, gap_end = np.divmod(best_idx, n_bins)
            gap_start = (
                left[0].reshape(-1, n_bins)[histogram_idx] == best_left[0][:, None]
            ).argmax(axis=1)
        else:
            gap_start = bins.take(best_idx)
            gap_end = bins.take(best_idx + 1, mode="clip") - 1
        splits = best >> 32 > 0
        feature = features[best_idx // scores.shape[1], nodes]
        return (
            splits * feature,
            np.where(splits, (gap_start + gap_end) // 2, n_bins - 1),
            best_left,
        )

    def _sorted(
        self, level: TreeLevel, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort each node's rows by bin for each candidate feature, and return their bins and amounts."""
        bits = int(max(self._growth.n_bins, level.size.max()) - 1).bit_length()
        offsets = level.per_row(level.starts())
        dtype = np.int32 if len(offsets) << 2 * bits < 2**31 else np.int64
        sort_keys = self._bins(level, features).astype(dtype)
        sort_keys <<= bits
        sort_keys += ((offsets << 2 * bits) + np.arange(len(offsets)) - offsets).astype(
            dtype
        )
        sort_keys.sort(axis=1)
        return sort_keys >> bits & (1 << bits) - 1, level.amounts.take(
            offsets + (sort_keys & (1 << bits) - 1), 1, mode="wrap"
        )


class _SumTreeBuilder(_BatchedTreeBuilder):
    """Builds trees for criteria that need only sums, which are bit-packed as the node statistics.

    Nodes with no more rows than bins get their own bucket, since sorting their rows is cheaper than a histogram.
    """

    def __init__(self, growth: SplitRules, bins: BinnedFeatures, roots: TreeLevel):
        (weight, *responses), totals = roots.amounts, np.add.reduceat(
            roots.amounts, roots.starts(), axis=1
        )
        fields = [weight, 1, *responses]
        sums = np.insert(totals, _COUNT, roots.size, axis=0)
        self._packing = packing = BitPacking(fields, sums.max(axis=1))
        packed = roots._replace(amounts=packing.words(fields))
        super().__init__(growth, bins, packed, packing.words(sums), [growth.n_bins])
        if growth.settings.criterion == "entropy":
            self._n_log_n = partial(
                _n_log_n(np.arange(totals[0].max() + 1)).take, mode="clip"
            )

    def _size(self, stats: np.ndarray) -> np.ndarray:
        return self._packing.line(stats, _COUNT)

    def _value(self, stats: np.ndarray) -> np.ndarray:
        return self._growth.means(np.array(self._totals(stats)))

    def _may_split(self, nodes: _NodeBatch, size: np.ndarray) -> np.ndarray:
        return self._growth.may_split(
            size, nodes.depth, np.array(self._totals(nodes.facts))
        )

    def _cost(self, size: np.ndarray) -> np.ndarray:
        return np.minimum(size, self._growth.n_bins)

    def _children(
        self,
        level: TreeLevel,
        stats: np.ndarray,
        left: np.ndarray,
        goes_right: np.ndarray,
    ) -> np.ndarray:
        return np.concatenate([left, stats - left], axis=1).reshape(len(stats), 2, -1)

    def _weighed(
        self,
        level: TreeLevel,
        stats: np.ndarray,
        features: np.ndarray,
        any_will_do: bool,
    ) -> tuple[np.ndarray | None, np.ndarray, np.ndarray]:
        n_cuts = self._cost(level.size)
        is_small = level.size[0] <= self._growth.n_bins
        bins, left = (
            self._sorted(level, features)
            if is_small
            else (None, self._binned(level, features))
        )
        left[..., n_cuts[:-1].cumsum()] -= stats[:, None, :-1]
        return bins, left.cumsum(axis=-1, out=left), self._gains(stats, n_cuts, left)

    def _totals(self, sums: np.ndarray) -> list[np.ndarray]:
        return self._packing.lines(sums, without=_COUNT)

    def _binned(self, level: TreeLevel, features: np.ndarray) -> np.ndarray:
        """Sum the amounts by node and bin for each candidate feature."""
        n_nodes = len(level.size)
        n_bins = self._growth.n_bins
        histograms = np.zeros(
            (len(level.amounts), len(features), n_nodes * n_bins), np.int64
        )
        offsets = level.per_row(
            np.arange(0, n_nodes * n_bins, n_bins, np.min_scalar_type(n_nodes * n_bins))
        )
        for i, feature in enumerate(features):
            cell_of_row = (offsets + self._bins(level, feature)).astype(np.intp)
            for histogram, amount in zip(histograms[:, i], level.amounts):
                np.add.at(histogram, cell_of_row, amount)
        return histograms

    def _gains(
        self, sums: np.ndarray, n_cuts: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        settings = self._growth.settings
        right = np.repeat(sums, n_cuts, axis=1)[:, None] - left
        if settings.criterion == "entropy":
            h_parent, h_left, h_right = (
                _weighted_entropy(self._totals(s), self._n_log_n)
                for s in (sums, left, right)
            )
            gain = np.subtract(np.repeat(h_parent, n_cuts), h_left, out=h_left)
            gain -= h_right
        else:
            gain = _squared_error_reduction(self._totals(left), self._totals(right))
        if settings.min_leaf > 1:
            gain *= (
                np.minimum(
                    self._packing.line(left, _COUNT), self._packing.line(right, _COUNT)
                )
                >= settings.min_leaf
            )
        return gain


class _MedianTreeBuilder(_BatchedTreeBuilder):
    """Builds trees for absolute error. Node statistics are the row count and the lower and upper median labels."""

    def __init__(self, growth: SplitRules, bins: BinnedFeatures, roots: TreeLevel):
        weight, amount = roots.amounts
        rows = np.array([weight, amount // weight])
        stats = np.vstack(
            [roots.size, *medians.weighted_median_bounds(rows[:1], rows[1], roots.size)]
        )
        super().__init__(
            growth,
            bins,
            roots._replace(amounts=rows),
            stats,
            _TRIED_SIZES + _BRACKETED_SIZES,
        )

    def _size(self, stats: np.ndarray) -> np.ndarray:
        return stats[0]

    def _value(self, stats: np.ndarray) -> np.ndarray:
        return self._growth.origin + self._growth.unit * stats[1:].mean(axis=0)[:, None]

    def _may_split(self, nodes: _NodeBatch, size: np.ndarray) -> np.ndarray:
        return self._growth.may_split(size, nodes.depth, None)

    def _cost(self, size: np.ndarray) -> np.ndarray:
        return (
            size
            if size[0] <= _TRIED_SIZES[-1]
            else np.full(len(size), self._growth.n_bins)
        )

    def _children(
        self,
        level: TreeLevel,
        stats: np.ndarray,
        left: np.ndarray,
        goes_right: np.ndarray,
    ) -> np.ndarray:
        (weight, label), n_right = level.amounts, np.add.reduceat(
            goes_right, level.starts(), dtype=np.int32
        )
        median_bounds = medians.weighted_median_bounds(
            weight * np.array([~goes_right, goes_right]), label, level.size
        )
        return np.array([[level.size - n_right, n_right], *median_bounds])

    def _weighed(
        self,
        level: TreeLevel,
        stats: np.ndarray,
        features: np.ndarray,
        any_will_do: bool,
    ) -> tuple[np.ndarray | None, np.ndarray, np.ndarray]:
        min_leaf = self._growth.settings.min_leaf
        if level.size[0] <= _TRIED_SIZES[-1]:
            bins, reordered = self._sorted(level, features)
            return (
                bins,
                reordered,
                medians.compute_split_gains(
                    level.size, level.amounts, reordered, min_leaf
                ),
            )
        bins = np.array([self._bins(level, feature) for feature in features])
        histogram = medians.LabelBucketHistogram(
            level.size, level.amounts, stats[1], bins, self._growth.n_bins
        )
        return (
            None,
            histogram.n_left()[None],
            histogram.gains(min_leaf, by_line=any_will_do),
        )


class _Frontier(NamedTuple):
    """The splittable nodes of a level, with each node's index (``place``), ``tree``, row bitmap and histograms."""

    place: np.ndarray
    tree: np.ndarray
    rows: np.ndarray
    histograms: np.ndarray


class _BitmapTreeBuilder:
    """Builds many binary classification trees with large leaves on one small dataset, using Gini impurity.

    Each node stores its rows as a bitmap, so splits move no data. Histograms are computed only for the
    smaller child and subtracted from the parent's to get the larger child's. This saves most of the
    work with noisy labels, where splits tend to separate only a few rows at a time.
    """

    def __init__(
        self,
        growth: SplitRules,
        bins: BinnedFeatures,
        sample_counts: np.ndarray,
        labels: np.ndarray,
    ):
        """``sample_counts[i, j]`` is the number of times tree ``i`` sampled row ``j``."""
        (n_features, n_rows), cuts = bins.by_feature.shape, np.arange(
            growth.n_bins, dtype=bins.by_row.dtype
        )
        self._growth = growth
        self._bins = bins
        self._width = 64 * math.ceil(n_rows / 64)
        self._cells = bins.by_feature + growth.n_bins * np.arange(n_features)[:, None]
        self._left_of = self._bitmaps(bins.by_feature[:, None] <= cuts[:, None])
        # Each amount packs the total weight in its low 16 bits and the positive class weight in its high 16 bits.
        self._amounts = np.zeros((len(sample_counts), self._width), np.int32)
        self._amounts[:, :n_rows] = sample_counts * (1 + (labels << 16))

    @staticmethod
    def suits(growth: SplitRules, targets: np.ndarray) -> bool:
        """Return whether this builder applies and the nodes are large enough to justify bitmaps and histograms."""
        settings, (n_targets, n_rows) = growth.settings, targets.shape
        supported = (
            settings.criterion == "gini" and settings.min_leaf == 1 and n_targets == 1
        )
        within_limits = n_rows < 2**15 and settings.min_split >= growth.n_bins
        return (
            supported
            and within_limits
            and bool(((targets == 0) | (targets == 1)).all())
        )

    def trees(self, keys: np.ndarray) -> Trees:
        """Build the same trees as :meth:`SplitRules.grow` from roots with the given keys."""
        growth = self._growth
        levels = []
        n_nodes = 0
        no_cut = self._growth.n_bins - 1
        rows = self._bitmaps(self._amounts > 0)
        stats = np.array(
            [np.bitwise_count(rows).sum(axis=1, dtype=int), self._amounts.sum(axis=1)]
        )
        active = np.flatnonzero(self._may_split(stats, 0))
        frontier = _Frontier(
            active, active, rows[active], self._root_histograms()[active]
        )
        while width := len(keys):
            feature = np.zeros(width, int)
            cut = np.full(width, no_cut)
            active = frontier.place
            feature[active], cut[active], left_amount = self._splits(
                frontier.histograms, growth.features(keys[active])
            )
            splits, depth = cut != no_cut, len(levels)
            rank = splits.cumsum() - 1
            n_splits = np.count_nonzero(splits)
            left = n_nodes + np.where(splits, width + rank, np.arange(width))
            levels.append(
                (
                    feature,
                    cut,
                    left,
                    left + splits * n_splits,
                    *stats,
                    np.full(width, depth),
                )
            )

            left_rows = frontier.rows & self._left_of[feature[active], cut[active]]
            left_stats = np.zeros_like(stats)
            left_stats[:, active] = (
                np.bitwise_count(left_rows).sum(axis=1, dtype=int),
                left_amount,
            )
            stats = np.hstack([left_stats[:, splits], (stats - left_stats)[:, splits]])
            keys = child_keys(keys[splits])
            n_nodes = n_nodes + width
            parents = np.flatnonzero(splits[active])
            children = rank[active[parents]] + np.array([[0], [n_splits]])
            frontier = self._below(
                frontier,
                parents,
                left_rows,
                children,
                stats[0],
                self._may_split(stats, depth + 1),
            )
        *split_fields, size, amount, depth = map(np.concatenate, zip(*levels))
        return Trees(
            *split_fields, growth.means(np.array(self._halves(amount))), size, depth
        )

    def _below(
        self,
        frontier: _Frontier,
        parents: np.ndarray,
        left_rows: np.ndarray,
        children: np.ndarray,
        size: np.ndarray,
        eligible: np.ndarray,
    ) -> _Frontier:
        """Build the next frontier from the ``children`` of ``parents`` that are eligible for splitting."""
        left_is_larger = size[children[0]] > size[children[1]]
        smaller, larger = np.where(left_is_larger, children[::-1], children)
        # Order sibling pairs by which child is eligible: only the larger, then both, then only the smaller.
        group = np.array([3, 2, 0, 1], np.uint8)[
            2 * eligible[larger] + eligible[smaller]
        ]
        both_start, both_end, n_pairs, _ = np.bincount(group, minlength=4).cumsum()
        order = group.argsort(kind="stable")[:n_pairs]
        parents = parents[order]
        tree = frontier.tree[parents]
        rows = frontier.rows[parents]
        smaller_rows = left_rows[parents]
        smaller_rows ^= rows * left_is_larger[order, None]
        smaller_histograms = self._histograms(tree, smaller_rows)
        histograms = np.empty(
            (both_end + n_pairs - both_start, *smaller_histograms.shape[1:]), np.int32
        )
        frontier.histograms.take(
            parents[:both_end], axis=0, out=histograms[:both_end], mode="wrap"
        )
        histograms[:both_end] -= smaller_histograms[:both_end]
        histograms[both_end:] = smaller_histograms[both_start:]
        pairs = (
            (larger[order], smaller[order]),
            (tree, tree),
            (rows ^ smaller_rows, smaller_rows),
        )
        return _Frontier(
            *(
                np.concatenate([large[:both_end], small[both_start:]])
                for large, small in pairs
            ),
            histograms,
        )

    def _splits(
        self, histograms: np.ndarray, orders: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best feature, threshold and left sum, falling back to the next feature that splits it."""
        nodes = np.arange(len(orders))
        n_first = self._growth.settings.features_per_split(orders.shape[1])
        feature, cut, left = self._search(histograms, nodes, orders[:, :n_first])
        unsplit = np.flatnonzero(cut == self._growth.n_bins - 1)
        if len(unsplit) and n_first < orders.shape[1]:
            retry_args = histograms, unsplit, orders[unsplit, n_first:]
            feature[unsplit], cut[unsplit], left[unsplit] = self._search(
                *retry_args, any_will_do=True
            )
        return feature, cut, left

    def _search(
        self,
        histograms: np.ndarray,
        nodes: np.ndarray,
        features: np.ndarray,
        any_will_do: bool = False,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left = histograms[nodes[:, None], features].cumsum(axis=2, dtype=np.int32)
        idx = np.arange(len(nodes))
        gain = _squared_error_reduction(
            self._halves(left), self._halves(left[..., -1:] - left)
        )
        # Compare gains by their high 32 bits. Ties resolve to the first feature's last threshold.
        scores = gain.view(np.int64) >> 32
        no_cut = self._growth.n_bins - 1
        best = scores.max(axis=2)
        col = (best > 0 if any_will_do else best).argmax(axis=1)
        left = left[idx, col]
        gap_end = no_cut - scores[idx, col, ::-1].argmax(axis=1)
        splits = best[idx, col] > 0
        best_left = left[idx, gap_end]
        gap_start = (left == best_left[:, None]).argmax(axis=1)
        return (
            splits * features[idx, col],
            np.where(splits, (gap_start + gap_end) // 2, no_cut),
            best_left,
        )

    def _root_histograms(self) -> np.ndarray:
        """Compute the root histograms. All roots share the same rows, so each feature is sorted only once."""
        amounts = np.ascontiguousarray(self._amounts.T)
        n_bins = self._growth.n_bins
        histograms = np.zeros((len(self._amounts), len(self._cells), n_bins), np.int32)
        for feature, bins in enumerate(self._bins.by_feature):
            counts = np.bincount(bins)
            sorted_amounts = amounts.take(bins.argsort(kind="stable"), axis=0)
            nonempty = np.flatnonzero(counts)
            starts = (counts.cumsum() - counts)[nonempty]
            histograms[:, feature, nonempty] = np.add.reduceat(
                sorted_amounts, starts, dtype=np.int32
            ).T
        return histograms

    def _histograms(self, tree: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum the amounts of the rows in each bitmap by feature and bin."""
        histograms = np.zeros(
            (len(tree), len(self._cells), self._growth.n_bins), np.int32
        )
        bitmap_bytes = rows.view(np.uint8).ravel()
        cells = histograms.ravel()
        nonzero = np.flatnonzero(bitmap_bytes != 0)
        bits = np.flatnonzero(np.unpackbits(bitmap_bytes.take(nonzero)).view(bool))
        positions = nonzero.take(bits >> 3) << 3 | bits & 7
        node = np.arange(len(tree)).repeat(
            np.bitwise_count(rows).sum(axis=1, dtype=int)
        )
        row = positions - node * self._width
        offsets = node * math.prod(histograms.shape[1:])
        amount = self._amounts.take((tree * self._width).take(node) + row)
        for start in range(0, len(row), _SLAB // 4):
            chunk = slice(start, start + _SLAB // 4)
            for feature_cells in self._cells:
                cell_of_row = feature_cells.take(row[chunk], mode="wrap")
                cell_of_row += offsets[chunk]
                np.add.at(cells, cell_of_row, amount[chunk])
        return histograms

    def _may_split(self, stats: np.ndarray, depth: int) -> np.ndarray:
        return self._growth.may_split(stats[0], depth, np.array(self._halves(stats[1])))

    def _bitmaps(self, mask: np.ndarray) -> np.ndarray:
        padded = np.zeros((*mask.shape[:-1], self._width // 8), np.uint8)
        packed = np.packbits(mask, axis=-1)
        padded[..., : packed.shape[-1]] = packed
        return padded.view(np.uint64)

    @staticmethod
    def _halves(amounts: np.ndarray) -> list[np.ndarray]:
        return [amounts & 2**16 - 1, amounts >> 16]


class TreeGrower:
    """Grows complete trees on in-memory data, with one column per target and ``n_bins`` quantile bins per feature."""

    def __init__(self, x: np.ndarray, targets: np.ndarray, n_bins: int = 64):
        order = np.argsort(targets[:, 0], kind="stable")
        self._targets = targets[order].T.astype(float)
        self._edges = np.stack([_bin_edges(column, n_bins) for column in x.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._edges, x[order].T)]
        )
        self._bins = BinnedFeatures.of(bins.astype(np.min_scalar_type(n_bins)))

    def grow(
        self, settings: ForestSettings, n_trees: int, rng: np.random.Generator
    ) -> Trees:
        """Grow a batch of ``n_trees`` trees."""
        n_rows = self._targets.shape[1]
        label_range = (self._targets.min(), self._targets.max())
        growth = SplitRules.of(
            settings, self._edges, label_range, n_rows, rng.integers(2**32)
        )
        sample_counts = np.ones((n_trees, n_rows), np.int64)
        if settings.bootstrap:
            sample_counts = np.stack(
                [
                    np.bincount(idx, minlength=n_rows)
                    for idx in rng.integers(n_rows, size=sample_counts.shape)
                ]
            )
        keys = rng.integers(2**64, size=n_trees, dtype=np.uint64)
        if _BitmapTreeBuilder.suits(growth, self._targets):
            trees = _BitmapTreeBuilder(
                growth, self._bins, sample_counts, *growth.responses(self._targets)
            ).trees(keys)
        else:
            in_bag = np.flatnonzero(sample_counts > 0)
            row = in_bag % n_rows
            weight = sample_counts.ravel()[in_bag]
            roots = TreeLevel(
                np.count_nonzero(sample_counts, axis=1),
                row,
                growth.amounts(self._targets, row, weight),
            )
            trees = growth.grow(self._bins, roots, keys, np.zeros(n_trees, int))
        return trees._replace(threshold=self._edges[trees.feature, trees.threshold])


def blocked_transpose(x: np.ndarray) -> np.ndarray:
    """Return a C-contiguous transpose, copying in blocks of rows that fit in the CPU cache."""
    if x.T.flags.c_contiguous:
        return x.T
    transposed = np.empty(x.T.shape, x.dtype)
    step = _SLAB // x.shape[1] + 1
    for start in range(0, len(x), step):
        transposed[:, start : start + step] = x[start : start + step].T
    return transposed


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Derive the keys of all left children, followed by those of all right children."""
    return scramble(np.concatenate([keys + 1, keys + 2]))


def _get_row_bins(
    bins: BinnedFeatures, level: TreeLevel, feature: np.ndarray
) -> np.ndarray:
    """Return each row's bin index for its node's ``feature``."""
    return bins.by_row.take(level.row * len(bins.by_feature) + level.per_row(feature))


def _deviations_removed(
    level: TreeLevel, cell_of_row: np.ndarray, cells: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return the reduction in absolute deviation from the median for splitting ``node`` after each of ``cells``.

    With rows sorted by cell, each side of a split is a contiguous range. The medians of all ranges are computed
    together, one bit of the target ranks at a time, as in a wavelet matrix (Claude et al., 2015).
    """
    rank = np.cumsum(np.diff(level.amounts[1] // level.amounts[0], prepend=0) > 0)
    stops = level.size.cumsum()
    order = np.argsort(cell_of_row)
    starts = stops - level.size
    cuts = np.searchsorted(cell_of_row[order], cells, "right")
    rank = (rank - level.per_row(rank[starts])).astype(np.int32)[order]
    amounts = level.amounts.T.take(order, axis=0)
    ranges = np.hstack([[starts, stops], [starts[node], cuts], [cuts, stops[node]]])

    def sum_ranges(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(values, axis=0, include_initial=True)
        return (
            prefix_sums.take(bounds[1], axis=0) - prefix_sums.take(bounds[0], axis=0)
        ).T

    weight, deviation = sum_ranges(amounts, ranges).copy()
    median_offset = weight // 2
    for bit in reversed(range(int(rank.max()).bit_length())):
        is_low = rank & (1 << bit) == 0
        low_idx = np.flatnonzero(is_low)
        low_ranges = np.cumulative_sum(is_low, include_initial=True).take(ranges)
        order = np.concatenate([low_idx, np.flatnonzero(~is_low)])
        rank = rank.take(order)
        amounts = amounts.take(order, axis=0)
        low_weight, low_amount = sum_ranges(amounts[: len(low_idx)], low_ranges)
        median_bit = (median_offset >= low_weight).astype(np.int64)
        median_offset -= median_bit * low_weight
        deviation -= 2 * median_bit * low_amount
        ranges = low_ranges + median_bit * (len(low_idx) + ranges - 2 * low_ranges)
    at_median = amounts.take(ranges[0], axis=0)
    deviation -= (2 * median_offset + weight % 2) * (at_median[:, 1] // at_median[:, 0])
    parent, left, right = np.split(deviation, [len(stops), len(stops) + len(cells)])
    return parent[node] - left - right


def tally(
    cell_of_row: np.ndarray, n_cells: int, amounts: list
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the non-empty cells and the per-cell sums of each amount. The first amount must be positive."""
    cells = None
    if n_cells > max(32 * len(cell_of_row), 2**16):
        cells, cell_of_row = np.unique(cell_of_row, return_inverse=True)
        n_cells = len(cells)
    elif n_cells > len(cell_of_row):
        # Deep nodes have sparse histograms, so reindex the occupied cells first.
        occupied = np.zeros(n_cells, bool)
        new_index = np.empty(n_cells, np.int32)
        occupied[cell_of_row] = True
        cells = np.flatnonzero(occupied)
        new_index[cells] = np.arange(len(cells))
        cell_of_row = new_index[cell_of_row].astype(np.intp)
        n_cells = len(cells)
    histograms = np.zeros((len(amounts), n_cells), np.int64)
    for sums, amount in zip(histograms, amounts):
        np.add.at(sums, cell_of_row, amount)
    if cells is None:
        cells = np.flatnonzero(histograms[0] > 0)
        histograms = histograms.take(cells, axis=1)
    return cells, list(histograms)


def _squared_error_reduction(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Return the reduction in squared error (Gini impurity for classification), scaled by the node weight."""
    n_left = left[0].astype(float)
    n_right = right[0].astype(float)
    diffs = [left_sum * n_right for left_sum in left[1:]]
    for diff, right_sum in zip(diffs, right[1:]):
        diff -= right_sum * n_left
    squares = (
        np.square(diffs[0], out=diffs[0])
        if len(diffs) == 1
        else sum(diff**2 for diff in diffs) + sum(diffs) ** 2
    )
    n_left *= n_right
    return np.divide(squares, np.maximum(n_left, 1, out=n_left), out=squares)


def _n_log_n(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1.0))


def _weighted_entropy(
    totals: Sequence[np.ndarray], n_log_n: Callable[[np.ndarray], np.ndarray] = _n_log_n
) -> np.ndarray:
    """Return entropy scaled by weight, given the total weight and the counts of all classes except the first."""
    total, second, *others = totals
    class_terms = n_log_n(second)
    for count in (*others, total - sum(others, second)):
        class_terms += n_log_n(count)
    return np.subtract(n_log_n(total), class_terms, out=class_terms)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between distinct values and padded with infinity."""
    mantissa, exponent = np.frexp(values)
    rounded = np.ldexp(
        np.rint(np.ldexp(mantissa, _SIGNIFICANT_BITS)), exponent - _SIGNIFICANT_BITS
    )
    distinct, counts = np.unique(rounded, return_counts=True)
    last = np.arange(len(distinct) - 1)
    if len(distinct) > n_bins:
        quantiles = np.searchsorted(
            np.cumsum(counts), np.arange(1, n_bins) * len(values) / n_bins
        )
        last = np.unique(np.minimum(quantiles, len(distinct) - 2))
    return np.pad(
        distinct[last] / 2 + distinct[last + 1] / 2,
        (0, n_bins - len(last)),
        constant_values=np.inf,
    )
