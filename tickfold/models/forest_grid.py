"""Share trees across a random forest parameter grid to train as few as possible.

A smaller forest is a prefix of a larger one, and a lower maximum depth or higher minimum split size is
equivalent to pruning a deeper tree. Only candidates that choose splits differently need separate trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tickfold.kernels.trees import ForestSettings


class PruningLimits(NamedTuple):
    """The maximum depth and minimum split size used to prune a fitted tree."""

    max_depth: int | None
    min_split: int


class ForestGrid:
    """Plans which trees to train for a list of candidate forests and derives each forest's predictions from them.

    Attributes:
        recipes: Maps each distinct split config to the pruning limits its trees are evaluated with.
        batches: Ranges of tree IDs whose votes are summed. Every forest ends on a batch boundary.
        shape: The number of batches, the number of split configs and the maximum number of pruning limits per config.
    """

    def __init__(self, forests: Sequence[ForestSettings], n_features: int):
        def get_split_key(forest: ForestSettings) -> tuple:
            return (
                forest.criterion,
                forest.min_leaf,
                forest.features_per_split(n_features),
                forest.bootstrap,
            )

        def get_pruning_limits(forest: ForestSettings) -> PruningLimits:
            return PruningLimits(forest.max_depth, forest.least_splittable())

        self.recipes: dict[ForestSettings, list[PruningLimits]] = {}
        variant_indices = {}
        for config_index, split_key in enumerate(
            dict.fromkeys(map(get_split_key, forests))
        ):
            matching_forests = [
                forest for forest in forests if get_split_key(forest) == split_key
            ]
            pruning_limits = list(
                dict.fromkeys(map(get_pruning_limits, matching_forests))
            )
            depths, min_splits = zip(*pruning_limits)
            max_depth = None if None in depths else max(depths)
            self.recipes[
                replace(
                    matching_forests[0], max_depth=max_depth, min_split=min(min_splits)
                )
            ] = pruning_limits
            variant_indices |= {
                (split_key, limits): (config_index, i)
                for i, limits in enumerate(pruning_limits)
            }
        self._recipe, self._pruning = np.array(
            [
                variant_indices[get_split_key(forest), get_pruning_limits(forest)]
                for forest in forests
            ]
        ).T

        self._n_trees = np.array([forest.n_trees for forest in forests])
        self.batches = [
            range(*bounds) for bounds in pairwise(sorted({0, *self._n_trees.tolist()}))
        ]
        self.shape = (
            len(self.batches),
            len(self.recipes),
            max(map(len, self.recipes.values())),
        )

    def mean_votes(self, votes: np.ndarray) -> np.ndarray:
        """Return each forest's mean leaf values, with shape (rows, forests, targets).

        ``votes`` holds summed leaf values indexed by row, batch, split config, pruning limits and target.
        """
        last_batch = np.searchsorted(
            [batch.stop for batch in self.batches], self._n_trees
        )
        return (
            votes.cumsum(axis=1)[:, last_batch, self._recipe, self._pruning]
            / self._n_trees[:, None]
        )
