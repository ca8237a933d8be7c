"""Distributed random forests that search a full parameter grid for little more than the cost of one forest per fold.

Rows are binned and stored once (:mod:`tickfold.models.binning`). Every tree is trained on all its
rows: large nodes are split from histograms, and small ones locally in their region's task
(:mod:`tickfold.models.crowns`). Small nodes whose rows mostly overlap share a region and one copy of those rows
(:mod:`tickfold.models.regions`). Model size grows with the data, so a forest is stored as a DataFrame. For scoring,
it is broadcast if it fits within the broadcast limit; otherwise the rows are shuffled to its regions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.kernels.trees import CLASS_CRITERIA, ForestSettings, SplitRules, Trees
from tickfold.models.binning import MAX_VOTES, Binning
from tickfold.models.crowns import BUD, OPEN, Subtrees, UpperTrees
from tickfold.models.dataset import NO_FOLD, Dataset, TrainingStats
from tickfold.models.forest_grid import ForestGrid
from tickfold.models.search import Grid, Search, get_score_schema, scores
from tickfold.models.serial import from_bytes, to_bytes
from tickfold.models.stands import SUBTREE_FRACTION, Stand, Wave
from tickfold.operators.grouped import Columns, Group, with_computed_columns
from tickfold.runtime import (
    WorkerSingleton,
    core_count,
    create_local_df,
    materialize_step,
    spread,
    get_task_limit,
)

# Approximate bytes a tree needs per subtree's worth of rows: for upper nodes, and for median search bucket boundaries.
_CROWN_BYTES_PER_BUD = 256
_FENCE_BYTES_PER_BUD = 4096
# Key of the row that stores a wave's tree groups in the forest DataFrame.
_TREE_GROUPS_KEY = -1


class Forest(NamedTuple):
    """A fitted forest. For each ``wave`` of trees, ``parts`` stores the tree groups and each region's subtrees."""

    binning: Binning
    growth: SplitRules
    n_waves: int
    parts: DataFrame | None

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``features`` replaced by ``prediction`` and ``probability``.

        Votes are summed as integers, so the broadcast and shuffle strategies give identical scores.
        """
        n_bytes = self.parts.agg(F.sum(F.length("bundle"))).first()[0]
        can_broadcast = n_bytes <= get_task_limit(df.sparkSession, "broadcastBytes")
        return (
            self._scored_in_place(df) if can_broadcast else self._scored_by_region(df)
        )

    def _scored_in_place(self, df: DataFrame) -> DataFrame:
        """Broadcast the forest to every worker and score rows during the scan."""
        binning, grid, (pruning_limits,) = (
            self.binning,
            self._grid(),
            self._grid().recipes.values(),
        )
        broadcast_forest = WorkerSingleton(
            df.sparkSession,
            _deserialize_parts,
            self.parts.select("wave", "key", "bundle").dropna().toArrow(),
        )

        def predict_batch(batch: Group) -> Columns:
            binned = np.zeros(len(batch), binning.layout)
            binned["bins"] = binning.bins(batch["features"])
            totals = np.zeros((len(batch), *grid.shape, binning.n_targets), np.int64)
            for tree_group, subtrees in broadcast_forest.value:
                x, (upper_trees,) = tree_group.bins(binned), tree_group.crowns
                for votes in (
                    upper_trees.own_votes(x, pruning_limits),
                    upper_trees.branch_votes(subtrees, x, pruning_limits),
                ):
                    totals[:, 0, 0] += np.ldexp(votes, binning.vote_bits).astype(
                        np.int64
                    )
            return scores(
                *_predict_from_leaf_means(
                    binning.side,
                    grid.mean_votes(np.ldexp(totals, -binning.vote_bits))[:, 0],
                )
            )

        schema = get_score_schema(binning.side.classes is not None)
        return with_computed_columns(
            spread(df), predict_batch, schema, replacing=["features"]
        )

    def _scored_by_region(self, df: DataFrame) -> DataFrame:
        """Shuffle binned rows to the regions that hold their subtrees, one wave at a time, and join the votes back."""
        packed_df = self.binning.packed(df)
        stats = self.binning.side
        vote_dfs = []
        for wave_id in range(self.n_waves):
            parts_df = self.parts.where(F.col("wave") == wave_id).drop("wave")
            tree_groups = _load_tree_groups(
                parts_df.where(F.col("key") == _TREE_GROUPS_KEY).first()["bundle"]
            )
            wave = Wave(self.binning, self._grid(), [self.growth], tree_groups)
            subtrees_df = parts_df.where(F.col("key") != _TREE_GROUPS_KEY)
            vote_dfs.append(
                materialize_step(wave.votes(packed_df, subtrees_df, _load_subtrees))
            )

        def predict_batch(batch: Group) -> Columns:
            return scores(*_predict_from_leaf_means(stats, batch["outcome"]))

        mean_votes_df = wave.counted(
            packed_df, reduce(DataFrame.union, vote_dfs), lambda means: means
        )
        return with_computed_columns(
            mean_votes_df,
            predict_batch,
            get_score_schema(stats.classes is not None),
            replacing=["outcome"],
        )

    def _grid(self) -> ForestGrid:
        return ForestGrid([self.growth.settings], len(self.binning.edges))


class ForestSearch(Search):
    """Grid search for random forest classifiers or regressors over the parameters of :class:`ForestSettings`.

    Features are discretised into ``n_bins`` quantile bins; labels are not binned. A candidate's trees are
    independent of the other candidates, the task size and the cluster size.
    """

    def __init__(self, data: Dataset, grid: Grid, n_bins: int = 64):
        super().__init__(data, grid)
        defaults = {"criterion": "gini" if data.classifies else "squared_error"}
        self._forests = [
            ForestSettings(**defaults | candidate) for candidate in self.candidates
        ]
        self._n_bins = n_bins
        if any(
            (forest.criterion in CLASS_CRITERIA) != data.classifies
            for forest in self._forests
        ):
            raise ValueError("the criterion does not suit the kind of label")

    def out_of_fold(self) -> DataFrame:
        packed_df = self._packed
        stats = self._side(NO_FOLD)
        vote_dfs = []
        for wave in self._waves(self._forests, range(self.data.n_folds)):
            vote_dfs.append(materialize_step(wave.votes(packed_df)))
        predictions_df = wave.counted(
            packed_df,
            reduce(DataFrame.union, vote_dfs),
            lambda means: _predict_from_leaf_means(stats, means)[0],
        )
        return predictions_df.select(
            "fold", "label", F.posexplode("outcome").alias("candidate", "prediction")
        )

    def fitted(self, candidate: int = 0, fold: int = NO_FOLD) -> Forest:
        def fit_subtrees(
            wave: Wave, region: int, given: list[pa.Array], _: Iterator
        ) -> Iterator[pa.RecordBatch]:
            fitted_subtrees = wave.grown(region, given, *wave.stands)
            return (
                pa.record_batch({"key": [2 * region], "bundle": [to_bytes(subtrees)]})
                for _, subtrees in fitted_subtrees
            )

        part_dfs = []
        for wave_id, wave in enumerate(self._waves([self._forests[candidate]], [fold])):
            subtrees_df = wave.map_regions(
                wave.routed(self._packed, voting=False), fit_subtrees
            )
            tree_groups_df = create_local_df(
                subtrees_df.sparkSession,
                [(_TREE_GROUPS_KEY, to_bytes(wave.stands))],
                subtrees_df.schema.toDDL(),
            )
            part_dfs.append(
                materialize_step(
                    subtrees_df.union(tree_groups_df).withColumn("wave", F.lit(wave_id))
                )
            )
        return Forest(
            self._binning,
            wave.growths[0],
            len(part_dfs),
            reduce(DataFrame.union, part_dfs),
        )

    @cached_property
    def _binning(self) -> Binning:
        return Binning.of(self.data, self._n_bins)

    @cached_property
    def _packed(self) -> DataFrame:
        return self._binning.packed(self.data.training_rows(), self.data.seed + 2)

    def _waves(
        self, forests: Sequence[ForestSettings], folds: Sequence[int]
    ) -> Iterator[Wave]:
        """Yield waves of trees with their upper levels fitted. A wave holds the same trees for every fold."""
        spark = self.data.rows.sparkSession
        seed = self.data.seed
        stats_by_fold = {fold: self._side(fold) for fold in folds}
        binning = self._binning
        grid = ForestGrid(forests, self.data.n_features)
        n_rows = self.data.n_training_rows
        max_region_rows = max(
            get_task_limit(spark, "regionBytes") // binning.layout.itemsize, 1
        )
        split_rules = [
            SplitRules.of(config, binning.edges, binning.side.label_range, n_rows, seed)
            for config in grid.recipes
        ]
        trees_per_wave = self._trees_per_wave(
            Wave(binning, grid, split_rules, []), max_region_rows
        )

        def create_tree_group(fold: int, batch_id: int, tree_ids: list[int]) -> Stand:
            state = OPEN if n_rows > max_region_rows else BUD
            roots = UpperTrees.of_roots(
                tree_ids, seed, binning.n_targets, stats_by_fold[fold].n_rows, state
            )
            return Stand(
                fold,
                batch_id,
                binning.bins(stats_by_fold[fold].mean[None])[0],
                [roots] * len(split_rules),
            )

        trees = [
            (fold, batch_id, tree_id)
            for batch_id, batch in enumerate(grid.batches)
            for tree_id in batch
            for fold in folds
        ]
        for start in range(0, len(trees), trees_per_wave):
            grouped_trees = groupby(
                sorted(trees[start : start + trees_per_wave]), key=lambda tree: tree[:2]
            )
            tree_groups = [
                create_tree_group(*key, [tree_id for *_, tree_id in group])
                for key, group in grouped_trees
            ]
            yield Wave(binning, grid, split_rules, tree_groups).with_crowns(
                self._packed, max_region_rows
            )

    def _trees_per_wave(self, wave: Wave, max_region_rows: int) -> int:
        """Return how many trees, each trained with every split config, fit a wave's broadcast and shuffle limits."""
        spark = self.data.rows.sparkSession
        n_rows = self.data.n_training_rows
        n_median_configs = sum(
            config.criterion == "absolute_error" for config in wave.grid.recipes
        )
        upper_tree_bytes = _CROWN_BYTES_PER_BUD * len(wave.growths)
        max_trees = MAX_VOTES
        if n_rows > max_region_rows:
            upper_tree_bytes = (
                upper_tree_bytes + _FENCE_BYTES_PER_BUD * n_median_configs
            ) * math.ceil(n_rows / max_region_rows / SUBTREE_FRACTION)
            # Worst case: no subtrees share a region, so every tree shuffles each row to a region and a vote back.
            shuffle_bytes = (
                n_rows
                * (wave.binning.layout.itemsize + wave.vote_layout.itemsize)
                * len(wave.growths)
            )
            max_trees = min(
                max_trees,
                get_task_limit(spark, "waveBytesPerCore")
                * core_count(spark)
                // shuffle_bytes,
            )
        return max(
            min(max_trees, get_task_limit(spark, "broadcastBytes") // upper_tree_bytes),
            1,
        )


def _deserialize_parts(parts: pa.Table) -> list[tuple[Stand, list[Subtrees]]]:
    """Return each wave's single tree group, paired with the subtrees from all its regions."""
    tree_groups, subtrees = {}, defaultdict(list)
    for wave_id, key, payload in zip(
        parts["wave"].to_pylist(), parts["key"].to_pylist(), parts["bundle"]
    ):
        if key == _TREE_GROUPS_KEY:
            (tree_groups[wave_id],) = _load_tree_groups(payload.as_py())
        else:
            subtrees[wave_id].append(from_bytes(payload.as_py(), (Subtrees, Trees)))
    return [
        (tree_group, subtrees[wave_id]) for wave_id, tree_group in tree_groups.items()
    ]


def _load_tree_groups(bundle: bytes) -> list[Stand]:
    """Load a wave's tree groups, clearing their fold so that they score every row."""
    return [
        tree_group._replace(fold=NO_FOLD)
        for tree_group in from_bytes(bundle, (Stand, UpperTrees, Trees))
    ]


def _load_subtrees(
    wave: Wave, region: int, given: list[pa.Array], stand: Stand
) -> Iterator[tuple[int, Subtrees]]:
    return (
        (0, from_bytes(payload.as_py(), (Subtrees, Trees)))
        for column in given
        for payload in column
    )


def _predict_from_leaf_means(
    side: TrainingStats, means: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute predictions and class probabilities from mean leaf values, whose last axis indexes the targets."""
    if side.classes is None:
        return np.clip(means[..., 0], *side.label_range), None
    probabilities = np.concatenate(
        [1 - means.sum(axis=-1, keepdims=True), means], axis=-1
    )[..., : len(side.classes)]
    return side.classes[probabilities.argmax(axis=-1)], probabilities.clip(0, 1)
