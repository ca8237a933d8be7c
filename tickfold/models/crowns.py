"""Upper tree levels, whose nodes have too many rows for one task, and the locally trained subtrees below them.

An open node is split using a histogram that Spark aggregates over all its rows. A child that fits in one
task becomes a subtree root (``BUD``). Subtree roots are partitioned into regions, each of which trains its
subtrees on their own rows (Panda et al., 2009). Histograms are integer-valued, and bootstrap weights and
feature sampling derive from row and node hashes, so a tree is the same wherever local training takes over.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tickfold.kernels.hashing import scramble
from tickfold.kernels.trees import (
    BinnedFeatures,
    SplitRules,
    TreeLevel,
    Trees,
    child_keys,
    blocked_transpose,
)
from tickfold.models.binning import Binning
from tickfold.models.forest_grid import PruningLimits

# Node states: trying the initial feature subset, retrying with the remaining features, final, or a subtree root.
OPEN, RETRIED, SETTLED, BUD = range(4)
# A quantised label value that starts a new label bucket in an open node's histograms.
FENCE_DTYPE = np.dtype([("node", "i8"), ("fence", "i8")])
# Trees are batched up to about this many rows in total, to keep the working set in the CPU cache.
_ROWS_TOGETHER = 200_000
# Poisson(1) CDF scaled by 2**16: the probability that a large bootstrap samples a row at most 0, 1, 2... times.
_POISSON_CDF = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(8)])
_POISSON_LOOKUP = np.searchsorted(_POISSON_CDF, np.arange(2**16)).astype(np.uint8)


class Subtrees(NamedTuple):
    """Locally trained ``trees`` and the upper-tree nodes they are rooted at (``buds``), in matching order."""

    buds: np.ndarray
    trees: Trees


class UpperTrees(NamedTuple):
    """The upper levels of ``trees``, with each node's random key, ``root``, state and region.

    ``fences`` holds label bucket boundaries for open nodes whose median search is still in progress.
    """

    trees: Trees
    keys: np.ndarray
    root: np.ndarray
    state: np.ndarray
    region: np.ndarray
    fences: np.ndarray = np.zeros(0, FENCE_DTYPE)

    @classmethod
    def of_roots(
        cls, tree_ids: Sequence[int], seed: int, n_targets: int, n_rows: int, state: int
    ) -> UpperTrees:
        """Create an unsplit root node for each tree id."""
        keys = scramble(
            scramble(np.array([seed]).astype(np.uint64))
            ^ scramble(np.array(tree_ids, np.uint64) + 1)
        )
        zeros = np.zeros(len(tree_ids), int)
        return cls(
            _make_leaves(0, zeros + n_rows, zeros, n_targets),
            keys,
            np.arange(len(keys)),
            zeros + state,
            zeros - 1,
        )

    def open_nodes(self) -> np.ndarray:
        """Return the indices of nodes that still need a histogram."""
        return np.flatnonzero(self.state < SETTLED)

    def parents_and_heirs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's parent (itself for a root) and larger child (-1 for a leaf)."""
        trees = self.trees
        parent = np.arange(len(self.keys))
        internal = np.flatnonzero(~self.trees.is_leaf())
        parent[trees.left[internal]] = parent[trees.right[internal]] = internal
        larger_child = np.where(
            trees.size[trees.left] >= trees.size[trees.right], trees.left, trees.right
        )
        return parent, np.where(trees.is_leaf(), -1, larger_child)

    def paths(self) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Return each node's decision path: interleaved features and directions, and the split thresholds."""
        paths = [((), ())] * len(self.keys)
        for node, (feature, threshold, *children) in enumerate(
            np.column_stack(self.trees[:4]).tolist()
        ):
            for direction, child in enumerate(children):
                if child != node:
                    paths[child] = (*paths[node][0], feature, direction), (
                        *paths[node][1],
                        threshold,
                    )
        return paths

    def extended(
        self,
        results: np.ndarray,
        bounds: np.ndarray,
        growth: SplitRules,
        max_local_rows: int,
    ) -> UpperTrees:
        """Return the trees after one pass, given split ``results`` for some open nodes and label ``bounds`` for the rest."""
        results = results[np.argsort(results["node"])]
        splits = results[results["n_left"] > 0]
        parents, first_id = splits["node"], len(self.keys)
        size = np.concatenate([splits["n_left"], splits["size"] - splits["n_left"]])
        depth = np.tile(self.trees.depth[parents] + 1, 2)
        trees = Trees(
            *map(
                np.concatenate,
                zip(
                    self.trees,
                    _make_leaves(first_id, size, depth, self.trees.value.shape[1]),
                ),
            )
        )
        trees.value[results["node"]], trees.size[results["node"]] = (
            results["value"],
            results["size"],
        )
        trees.feature[parents], trees.threshold[parents] = (
            splits["feature"],
            splits["cut"],
        )
        trees.left[parents], trees.right[parents] = np.split(
            first_id + np.arange(len(size)), 2
        )
        # An open node with neither a result nor label bounds is a root with an empty bootstrap sample.
        state = np.where(self.state < SETTLED, BUD, self.state)
        state[bounds["node"]] = self.state[bounds["node"]]
        state[results["node"]] = np.where(results["retry"], RETRIED, SETTLED)
        child_state = np.where(
            (size > max_local_rows) | (depth >= growth.settings.depth_limit()),
            OPEN,
            BUD,
        )
        keys = np.append(self.keys, child_keys(self.keys[parents]))
        root = np.append(self.root, np.tile(self.root[parents], 2))
        bounds = np.concatenate(
            [self.fences[state[self.fences["node"]] < SETTLED], bounds]
        )
        return UpperTrees(
            trees,
            keys,
            root,
            np.append(state, child_state),
            np.full(len(keys), -1),
            bounds,
        )

    def arrivals(
        self, x: np.ndarray, node_mask: np.ndarray, draws: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Route rows of ``x`` to the leaves in ``node_mask``, yielding batches of (nodes, row indices, weights).

        If ``draws`` is given, only rows in a tree's bootstrap sample are included. A root in state ``BUD``
        with an empty sample falls back to all rows. Each node's rows are contiguous.
        """
        batch, n_rows = {}, 0
        for node, rows in self._rows_by_node(x, node_mask):
            batch[node], n_rows = rows, n_rows + len(rows)
            if n_rows >= _ROWS_TOGETHER:
                yield from self._drawn(batch, draws)
                batch, n_rows = {}, 0
        if batch:
            yield from self._drawn(batch, draws)

    def _rows_by_node(
        self, x: np.ndarray, node_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each selected leaf with its ascending row indices, skipping branches that contain no selected leaf."""
        trees = self.trees
        is_leaf = self.trees.is_leaf()
        parent = self.parents_and_heirs()[0]
        on_path = np.zeros(len(parent), bool)
        frontier = np.flatnonzero(node_mask & is_leaf)
        if not len(frontier) or not len(x):
            return
        while not on_path[frontier].all():
            on_path[frontier], frontier = True, parent[frontier]
        columns = blocked_transpose(x)
        all_rows = np.arange(len(x))
        stack = [
            (root, all_rows)
            for root in np.flatnonzero(on_path & (trees.depth == 0))[::-1]
        ]
        while stack:
            node, rows = stack.pop()
            if is_leaf[node]:
                yield node, rows
                continue
            column = columns[trees.feature[node]]
            is_root = rows is all_rows
            goes_right = (column if is_root else column.take(rows)) > int(
                trees.threshold[node]
            )
            for child, row_mask in (
                (trees.right[node], goes_right),
                (trees.left[node], ~goes_right),
            ):
                if on_path[child] and len(selected := np.flatnonzero(row_mask)):
                    stack.append((child, selected if is_root else rows.take(selected)))

    def _drawn(
        self, batch: dict[int, np.ndarray], draws: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield one batch for :meth:`arrivals`, bootstrapped if ``draws`` is given. Skip it if no rows are sampled."""
        nodes = np.array(list(batch))
        size = np.array([len(rows) for rows in batch.values()])
        row_idx = np.concatenate(list(batch.values()))
        if draws is None:
            yield np.repeat(nodes, size), row_idx, np.ones(len(row_idx), np.int64)
            return
        keys = np.repeat(self.keys[self.root[nodes]], size)
        weights = _POISSON_LOOKUP.take(
            (scramble(keys ^ draws.take(row_idx)) >> 48).view(np.int64)
        )
        is_empty_sample = np.maximum.reduceat(weights, size.cumsum() - size) == 0
        weights += np.repeat(
            is_empty_sample & (self.state[self.root[nodes]] == BUD), size
        )
        if len(in_bag := np.flatnonzero(weights > 0)):
            yield np.repeat(nodes, size).take(in_bag), row_idx.take(
                in_bag
            ), weights.take(in_bag).astype(np.int64)

    def branches(
        self,
        region: int,
        growth: SplitRules,
        binning: Binning,
        x: np.ndarray | BinnedFeatures,
        rows: np.ndarray,
        *coarser_rules: SplitRules,
    ) -> Iterator[Subtrees]:
        """Train a region's subtrees on its packed ``rows`` and binned features ``x``. Medians require ascending labels.

        Each result is followed by the same subtrees regrown under each of ``coarser_rules``, which must be
        ordered by increasing minimum leaf size.
        """
        x = BinnedFeatures.of(x)
        targets = binning.targets(rows["label"])
        for nodes, row_idx, weights in self.arrivals(
            x.by_feature.T, self.region == region, get_bootstrap_draws(growth, rows)
        ):
            order = np.argsort(nodes, kind="stable")
            starts = np.flatnonzero(np.diff(nodes[order], prepend=-1))
            subtree_roots = nodes[order[starts]]
            row_idx = row_idx[order]
            level = TreeLevel(
                np.diff(starts, append=len(row_idx)),
                row_idx,
                growth.amounts(targets, row_idx, weights[order]),
            )
            trees = growth.grow(
                x, level, self.keys[subtree_roots], self.trees.depth[subtree_roots]
            )
            yield Subtrees(
                subtree_roots, trees._replace(value=binning.summable(trees.value))
            )
            for rules in coarser_rules:
                trees = rules.regrow(trees, x, level, self.keys[subtree_roots])
                yield Subtrees(
                    subtree_roots, trees._replace(value=binning.summable(trees.value))
                )

    def own_votes(
        self, x: np.ndarray, pruning_limits: Sequence[PruningLimits]
    ) -> np.ndarray:
        """Sum the predictions of terminal nodes in the upper trees, indexed by (row, pruning limits, target)."""
        values = np.stack(
            [self.trees.value[self.trees.pruned(*limits)] for limits in pruning_limits],
            axis=1,
        )
        votes = np.zeros((len(x), *values.shape[1:]))
        for node, rows in self._rows_by_node(x, values.any(axis=(1, 2))):
            votes[rows] += values[node]
        return votes

    def branch_votes(
        self,
        subtrees: Iterable[Subtrees],
        x: np.ndarray,
        pruning_limits: Sequence[PruningLimits],
    ) -> np.ndarray:
        """Sum the predictions of terminal nodes in ``subtrees``, indexed by (row, pruning limits, target)."""
        votes = np.zeros((len(pruning_limits), self.trees.value.shape[1], len(x)))
        terminal_maps = [self.trees.pruned(*limits) for limits in pruning_limits]
        by_feature = blocked_transpose(x).T
        for subtree_roots, trees in subtrees:
            for nodes, row_idx, _ in self.arrivals(
                by_feature, np.isin(np.arange(len(self.keys)), subtree_roots)
            ):
                leaves = trees.descend(
                    x, row_idx, np.searchsorted(subtree_roots, nodes)
                )
                for sums, terminals, terminal_map in zip(
                    votes, trees.stops(leaves, pruning_limits), terminal_maps
                ):
                    values = trees.value.take(terminals, axis=0).T
                    if (terminal_map[subtree_roots] != subtree_roots).any():
                        values = values * (terminal_map[nodes] == nodes)
                    for target_sums, target_values in zip(sums, values):
                        np.add.at(target_sums, row_idx, target_values)
        return votes.transpose(2, 0, 1)


def get_bootstrap_draws(growth: SplitRules, rows: np.ndarray) -> np.ndarray | None:
    """Return the random draw of each packed row, or None if bootstrapping is disabled."""
    return np.ascontiguousarray(rows["draw"]) if growth.settings.bootstrap else None


def _make_leaves(
    first_id: int, size: np.ndarray, depth: np.ndarray, n_targets: int
) -> Trees:
    node_ids = first_id + np.arange(len(size))
    zeros = np.zeros(len(size), int)
    return Trees(
        zeros, zeros, node_ids, node_ids, np.zeros((len(size), n_targets)), size, depth
    )
