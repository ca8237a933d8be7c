"""Spark passes that train batches of trees on packed rows and aggregate their votes."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, cycle, groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.columns import uniform
from tickfold.kernels.trees import BinnedFeatures, SplitRules, blocked_transpose
from tickfold.models.binning import MISSING_BIN, Binning
from tickfold.models.crowns import (
    BUD,
    FENCE_DTYPE,
    SETTLED,
    Subtrees,
    UpperTrees,
    get_bootstrap_draws,
)
from tickfold.models.forest_grid import ForestGrid
from tickfold.models.histograms import HistogramPass
from tickfold.models.regions import SubtreeRoot, assign_regions
from tickfold.operators.grouped import Group, matrix_to_arrow
from tickfold.operators.records import (
    BUNDLE_COLUMNS,
    KeyGroup,
    bundle_by_key,
    map_key_groups,
    unpack_records,
)
from tickfold.runtime import (
    PortableBroadcast,
    core_count,
    create_local_df,
    materialize_step,
    release_step,
    task_count,
    get_task_limit,
)

# Approximate bytes of packed rows a task reads per chunk, and of histograms it buffers before flushing.
_HELPING_BYTES = 8 * 2**20
_HELD_HISTOGRAM_BYTES = 64 * 2**20
# Rows are routed in batches of about this many (row, tree) positions.
_MAX_POSITIONS_PER_BATCH = 2**24
# A subtree trains on at most this fraction of a region's rows, leaving room for similar subtrees from other folds.
SUBTREE_FRACTION = 1 / 3
# Rows sampled per region's worth of data to estimate the overlap between subtrees.
_SAMPLES_PER_REGION = 512
# Regions differ in cost, so run several tasks per core to even out the skew.
_TASKS_PER_CORE = 6
# Each task needs its own copy of the rows, so a core only gets another per this many regions' worth of subtrees.
_REGIONS_PER_TASK = 16
# Votes are aggregated in blocks of this many consecutively numbered rows.
_BLOCK_ROWS = 1024
# A histogram key stores the index of its UpperTrees in the high 32 bits.
_UINT32_RANGE = 2**32

# Takes a wave, a region, the region's bundles and a tree batch, and yields (config index, subtrees) pairs.
SubtreeSource = Callable[
    ["Wave", int, list[pa.Array], "Stand"], Iterable[tuple[int, Subtrees]]
]


class Stand(NamedTuple):
    """A tree batch: trees from one ``batch`` under every config, trained without ``fold`` and used to score it.

    Missing features are imputed from ``fillers``, which holds the bin of each feature's mean outside the fold.
    """

    fold: int
    batch: int
    fillers: np.ndarray
    crowns: list[UpperTrees]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """Return the feature bins of packed rows, with missing values imputed."""
        bins = rows["bins"].copy()
        missing_idx = np.flatnonzero(bins == MISSING_BIN)
        bins.put(missing_idx, self.fillers.take(missing_idx % len(self.fillers)))
        return bins

    def learners(self, rows: np.ndarray) -> np.ndarray:
        """Return the packed rows used for training."""
        return rows.compress(rows["fold"] != self.fold)

    def voters(self, rows: np.ndarray) -> np.ndarray:
        """Return the packed rows held out for scoring."""
        return rows.compress(rows["fold"] == self.fold)

    def is_bare(self) -> bool:
        """Return whether every root is a subtree root, in which case the upper trees cast no votes."""
        return not any((upper.state == SETTLED).any() for upper in self.crowns)


@dataclass(frozen=True)
class Wave:
    """As many tree batches as can be broadcast and shuffled together. ``growths`` holds each grid config's split rules."""

    binning: Binning
    grid: ForestGrid
    growths: list[SplitRules]
    stands: list[Stand]

    @cached_property
    def vote_layout(self) -> np.dtype:
        """The record dtype for one row's votes from trees of one batch and config, by pruning and target."""
        values_field = (
            "values",
            self.binning.vote_type,
            (self.grid.shape[2], self.binning.n_targets),
        )
        return np.dtype(
            [("place", "i2"), ("batch", "i2"), ("recipe", "i2"), values_field]
        )

    @property
    def n_regions(self) -> int:
        """The number of regions that subtrees are assigned to, or 1 if there are no subtrees."""
        return 1 + max(0, *(int(upper.region.max()) for _, upper, _ in self._crowns()))

    def with_crowns(self, packed_df: DataFrame, region_rows: int) -> Wave:
        """Split open nodes, one level of all trees per pass, until all subtrees are small, then assign them to regions."""
        wave, splits_df = self, None
        while any(len(upper.open_nodes()) for _, upper, _ in wave._crowns()):
            previous_df = splits_df
            splits_df = wave._verdicts(packed_df, splits_df)
            wave = wave._extended(splits_df, math.ceil(SUBTREE_FRACTION * region_rows))
            release_step(previous_df)
        release_step(splits_df)
        return wave._with_regions(packed_df, region_rows)

    def routed(self, packed_df: DataFrame, voting: bool) -> DataFrame:
        """Bundle each region's deduplicated training rows under the key ``2 * region``.

        If ``voting`` is set, the key ``2 * region + 1`` holds the remaining rows that the region scores.
        """

        def route_rows(
            wave: Wave, chunks: Iterator[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            n_trees = sum(
                int(upper.root.max()) + 1
                for tree_batch, upper, _ in wave._crowns()
                if not tree_batch.is_bare()
            )
            for chunk in chunks:
                for rows in np.array_split(
                    chunk, len(chunk) * n_trees // _MAX_POSITIONS_PER_BATCH + 1
                ):
                    for keys, row_idx in wave._destinations(rows, voting):
                        yield bundle_by_key(keys, rows.take(row_idx))

        return self._map_chunks(packed_df, route_rows)

    def in_lanes(self, bundles_df: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Re-key stored subtrees and rows to score by subpartition, and also return each subpartition's region.

        Each region hashes its subtrees into buckets of bounded size, and its rows into buckets of at most one task's
        share. Every pair of buckets forms a subpartition, so task memory stays bounded as the forest grows.
        """
        spark = bundles_df.sparkSession
        key = F.col("key")
        region_bytes = get_task_limit(bundles_df.sparkSession, "regionBytes")
        sizes = Group(
            bundles_df.groupBy("key")
            .agg(F.sum(F.length("bundle")).alias("size"))
            .toArrow()
        )
        subtree_bytes, row_bytes = (
            np.bincount(sizes["key"], sizes["size"], 2 * self.n_regions)
            .reshape(-1, 2)
            .T
        )
        task_bytes = max(
            row_bytes.sum() / task_count(spark, _TASKS_PER_CORE), region_bytes
        )
        n_tree_buckets, n_row_buckets = (
            np.ceil([subtree_bytes / region_bytes, row_bytes / task_bytes])
            .clip(1)
            .astype(int)
        )
        n_subpartitions = n_tree_buckets * n_row_buckets
        lookup = zip(
            range(self.n_regions),
            n_subpartitions.cumsum() - n_subpartitions,
            n_tree_buckets,
            n_row_buckets,
        )
        lookup = create_local_df(
            spark,
            lookup,
            "region bigint, first bigint, n_shelves bigint, n_parts bigint",
        )

        n_buckets, n_replicas = (
            F.expr(f"if(key % 2 = {parity}, n_shelves, n_parts)") for parity in (0, 1)
        )
        # Safe to broadcast: there are fewer regions than nodes in the wave, which is itself sized for broadcast.
        salted_df = bundles_df.withColumn("region", F.shiftright(key, 1)).join(
            F.broadcast(lookup), "region"
        )
        salted_df = salted_df.withColumn("own", F.pmod(F.xxhash64("bundle"), n_buckets))
        salted_df = salted_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )
        subpartition = F.expr(
            "first + if(key % 2 = 0, own * n_parts + copy, copy * n_parts + own)"
        )
        return salted_df.select(
            (2 * subpartition + key % 2).alias("key"), "bundle"
        ), np.repeat(np.arange(self.n_regions), n_subpartitions)

    def map_regions(
        self,
        bundles_df: DataFrame,
        func: Callable[..., Iterator[pa.RecordBatch]],
        divisible: bool = False,
    ) -> DataFrame:
        """Call ``func`` per region with the wave, the region, its even key's bundles and chunks of its odd key's rows.

        If ``divisible`` is set, the subtrees and rows of a large region are split across several tasks.
        """
        spark = bundles_df.sparkSession
        bundles_df, regions = (
            self.in_lanes(bundles_df)
            if divisible
            else (bundles_df, np.arange(self.n_regions))
        )
        wave_bc = PortableBroadcast(spark, self)
        chunk_bytes = get_task_limit(spark, "regionBytes")

        def process_partition(
            key_groups: Iterator[KeyGroup],
        ) -> Iterator[pa.RecordBatch]:
            for subpartition, paired_groups in groupby(
                key_groups, key=lambda group: group[0] // 2
            ):
                (key, columns), bundles = next(paired_groups), []
                if key % 2 == 0:
                    bundles = list(columns)
                    columns = (
                        column
                        for _, row_columns in paired_groups
                        for column in row_columns
                    )
                scoring_chunks = _iter_record_chunks(
                    columns, wave_bc.value.binning.layout, chunk_bytes
                )
                yield from func(
                    wave_bc.value, int(regions[subpartition]), bundles, scoring_chunks
                )

        n_partitions = min(len(regions), task_count(spark, _TASKS_PER_CORE))
        return map_key_groups(
            bundles_df,
            n_partitions,
            process_partition,
            BUNDLE_COLUMNS,
            dealt_by=F.shiftright("key", 1),
        )

    def stands_in(self, region: int) -> list[Stand]:
        """Return the tree batches that have a subtree in ``region``."""
        return [
            tree_batch
            for tree_batch in self.stands
            if any(region in upper.region for upper in tree_batch.crowns)
        ]

    def grown(
        self, region: int, bundles: list[pa.Array], tree_batch: Stand
    ) -> Iterator[tuple[int, Subtrees]]:
        """Train a tree batch's subtrees on a region's bundled rows, yielding (config index, subtrees) pairs."""
        rows = tree_batch.learners(unpack_records(bundles, self.binning.layout))
        if any(rules.settings.criterion == "absolute_error" for rules in self.growths):
            rows = rows.take(np.argsort(rows["label"]))
        x = BinnedFeatures.of(tree_batch.bins(rows))
        for config_ids in self._kindred(tree_batch):
            upper, (finest, *coarser) = tree_batch.crowns[config_ids[0]], (
                self.growths[config_id] for config_id in config_ids
            )
            yield from zip(
                cycle(config_ids),
                upper.branches(region, finest, self.binning, x, rows, *coarser),
            )

    def votes(
        self,
        packed_df: DataFrame,
        stored_df: DataFrame | None = None,
        source: SubtreeSource = grown,
    ) -> DataFrame:
        """Return bundled votes on each tree batch's held-out fold, from its upper trees and their subtrees.

        Subtrees are trained on the fly on the other folds, unless ``source`` reads them from ``stored_df``.
        """
        is_training = stored_df is None

        def score_upper_trees(
            wave: Wave, chunks: Iterator[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks:
                for tree_batch in wave.stands:
                    x = blocked_transpose(
                        tree_batch.bins(rows := tree_batch.voters(chunk))
                    ).T
                    for config_id, (upper, prunings) in enumerate(
                        zip(tree_batch.crowns, wave.grid.recipes.values())
                    ):
                        yield wave._ballots(
                            tree_batch, config_id, rows, upper.own_votes(x, prunings)
                        )

        def score_subtrees(
            wave: Wave,
            region: int,
            bundles: list[pa.Array],
            scoring_chunks: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            train_rows = unpack_records(
                bundles if is_training else [], wave.binning.layout
            )
            prunings = list(wave.grid.recipes.values())
            for chunk in chain(
                [np.concatenate([train_rows, next(scoring_chunks, train_rows[:0])])],
                scoring_chunks,
            ):
                for tree_batch in wave.stands_in(region):
                    rows, votes = tree_batch.voters(chunk), defaultdict(float)
                    x = tree_batch.bins(rows)
                    indexed_subtrees = (
                        source(wave, region, bundles, tree_batch) if len(rows) else ()
                    )
                    for config_id, group in groupby(
                        indexed_subtrees, key=lambda item: item[0]
                    ):
                        subtrees = (trees for _, trees in group)
                        votes[config_id] += tree_batch.crowns[config_id].branch_votes(
                            subtrees, x, prunings[config_id]
                        )
                    yield from (
                        wave._ballots(tree_batch, config_id, rows, totals)
                        for config_id, totals in votes.items()
                    )

        bundles_df = self.routed(packed_df, voting=True)
        votes_df = self.map_regions(
            bundles_df if is_training else stored_df.union(bundles_df),
            score_subtrees,
            divisible=not is_training,
        )
        return (
            votes_df
            if all(map(Stand.is_bare, self.stands))
            else votes_df.union(self._map_chunks(packed_df, score_upper_trees))
        )

    def counted(
        self,
        packed_df: DataFrame,
        votes_df: DataFrame,
        outcome_func: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Add an ``outcome`` array column to ``packed_df`` by applying ``outcome_func`` to each forest's mean votes."""
        grid = self.grid
        vote_dtype = self.vote_layout
        vote_bits = self.binning.vote_bits
        shape = (_BLOCK_ROWS, *grid.shape, self.binning.n_targets)
        # Zero votes are not shuffled, so add an empty bundle per block to keep every block in the output.
        blocks_df = packed_df.where(F.col("_number") % _BLOCK_ROWS == 0).selectExpr(
            f"_number div {_BLOCK_ROWS}", "x''"
        )

        def aggregate_votes(key_groups: Iterator[KeyGroup]) -> Iterator[pa.RecordBatch]:
            for block, columns in key_groups:
                totals = np.zeros(shape, np.int64)
                for records in _iter_record_chunks(columns, vote_dtype):
                    offsets = np.ravel_multi_index(
                        (records["place"], records["batch"], records["recipe"], 0, 0),
                        shape,
                    )
                    flat_idx = offsets[:, None] + np.arange(shape[-2] * shape[-1])
                    np.add.at(
                        totals.ravel(),
                        flat_idx.ravel(),
                        records["values"].ravel().astype(np.int64),
                    )
                means = grid.mean_votes(np.ldexp(totals, -vote_bits))
                outcome = matrix_to_arrow(
                    outcome_func(means).reshape(_BLOCK_ROWS, -1).astype(float)
                )
                yield pa.record_batch(
                    {
                        "_number": block * _BLOCK_ROWS + np.arange(_BLOCK_ROWS),
                        "outcome": outcome,
                    }
                )

        n_partitions = task_count(packed_df.sparkSession)
        outcomes_df = map_key_groups(
            votes_df.union(blocks_df),
            n_partitions,
            aggregate_votes,
            "_number bigint, outcome array<double>",
        )
        return packed_df.join(outcomes_df, "_number").drop("_number", "_packed")

    def _crowns(self) -> list[tuple[Stand, UpperTrees, SplitRules]]:
        return [
            (tree_batch, *pair)
            for tree_batch in self.stands
            for pair in zip(tree_batch.crowns, self.growths)
        ]

    def _kindred(self, tree_batch: Stand) -> list[list[int]]:
        """Group configs that have identical upper trees and differ only in minimum node sizes, smallest first."""
        groups = defaultdict(list)
        for config_id, rules in sorted(
            enumerate(self.growths), key=lambda item: item[1].settings.min_leaf
        ):
            upper = tree_batch.crowns[config_id]
            signature = (
                array.tobytes()
                for array in (
                    upper.keys,
                    upper.state,
                    upper.trees.feature,
                    upper.trees.threshold,
                )
            )
            groups[replace(rules.settings, min_split=2, min_leaf=1), *signature].append(
                config_id
            )
        return list(groups.values())

    def _replacing(self, upper_trees: Iterable[UpperTrees]) -> Wave:
        upper_trees = iter(upper_trees)
        return replace(
            self,
            stands=[
                batch._replace(crowns=[next(upper_trees) for _ in batch.crowns])
                for batch in self.stands
            ],
        )

    def _histograms(self, upper_id: int) -> HistogramPass:
        batch_idx, config_id = divmod(upper_id, len(self.growths))
        return HistogramPass(
            self.stands[batch_idx].crowns[config_id],
            self.growths[config_id],
            self.binning,
        )

    def _verdicts(
        self, packed_df: DataFrame, previous_df: DataFrame | None
    ) -> DataFrame:
        """Materialize one pass, which aggregates each open node's histograms in the task that chooses its split.

        The split and ``FENCE_DTYPE`` records of upper trees ``n`` have the keys ``~(2 * n)`` and ``~(2 * n + 1)``. The other
        keys hold the histograms that the next pass subtracts from, as this pass does with those in ``previous_df``.
        """
        spark = packed_df.sparkSession
        wave_bc = PortableBroadcast(spark, self)

        def build_histograms(
            wave: Wave, chunks: Iterator[np.ndarray]
        ) -> Iterator[pa.RecordBatch]:
            entries, buffered = wave._crowns(), {}
            passes = {
                upper_id: wave._histograms(upper_id)
                for upper_id, entry in enumerate(entries)
                if len(entry[1].open_nodes())
            }

            def flush() -> Iterator[pa.RecordBatch]:
                while buffered:
                    upper_id, cells = buffered.popitem()
                    yield bundle_by_key(
                        upper_id * _UINT32_RANGE + passes[upper_id].families(cells),
                        cells,
                    )

            for chunk in chunks:
                for batch_idx, batch_passes in groupby(
                    passes.items(), key=lambda item: item[0] // len(wave.growths)
                ):
                    tree_batch = wave.stands[batch_idx]
                    x = blocked_transpose(
                        tree_batch.bins(rows := tree_batch.learners(chunk))
                    ).T
                    for upper_id, histograms in batch_passes:
                        accumulated = buffered.get(upper_id, histograms.merged())
                        buffered[upper_id] = histograms.merged(
                            accumulated, *histograms.of_rows(x, rows)
                        )
                        if (
                            sum(cells.nbytes for cells in buffered.values())
                            > _HELD_HISTOGRAM_BYTES
                        ):
                            yield from flush()
            yield from flush()

        def choose_splits(key_groups: Iterator[KeyGroup]) -> Iterator[pa.RecordBatch]:
            for upper_id, node_groups in groupby(
                key_groups, key=lambda group: group[0] // _UINT32_RANGE
            ):
                histograms = wave_bc.value._histograms(upper_id)
                for _, columns in node_groups:
                    cells = np.zeros(0, histograms.layout)
                    for chunk in _iter_record_chunks(columns, histograms.layout):
                        cells = histograms.merged(cells, chunk)
                    *results, parent_cells = histograms.verdict(cells)
                    for key, records in enumerate(results, 2 * upper_id):
                        yield bundle_by_key(np.full(len(records), ~key), records)
                    yield bundle_by_key(
                        upper_id * _UINT32_RANGE
                        + histograms.heirs_families(parent_cells),
                        parent_cells,
                    )

        # A task's histogram size does not grow with its row count, so use only enough tasks to keep the cores busy.
        cells_df = self._map_chunks(
            packed_df.coalesce(core_count(spark)), build_histograms, wave_bc
        )
        if previous_df is not None:
            cells_df = cells_df.union(previous_df.where(F.col("key") >= 0))
        splits_df = materialize_step(
            map_key_groups(cells_df, task_count(spark), choose_splits, BUNDLE_COLUMNS)
        )
        wave_bc.release()
        return splits_df

    def _extended(self, splits_df: DataFrame, max_subtree_rows: int) -> Wave:
        """Return the wave with one pass applied. Only the split and ``FENCE_DTYPE`` records are collected to the driver."""
        collected = [[] for _ in range(2 * len(self._crowns()))]
        for key, bundle in splits_df.where(F.col("key") < 0).collect():
            collected[~key].append(bundle)

        def apply_splits(
            upper_id: int, upper: UpperTrees, rules: SplitRules
        ) -> UpperTrees:
            keyed_dtypes = enumerate(
                (self._histograms(upper_id).finding, FENCE_DTYPE), 2 * upper_id
            )
            splits, fences = (
                np.frombuffer(b"".join(collected[key]), dtype)
                for key, dtype in keyed_dtypes
            )
            return upper.extended(splits, fences, rules, max_subtree_rows)

        return self._replacing(
            apply_splits(upper_id, *entry[1:])
            for upper_id, entry in enumerate(self._crowns())
        )

    def _with_regions(self, packed_df: DataFrame, region_rows: int) -> Wave:
        """Assign subtrees to regions, co-locating related ones. The bounded row sample does not affect the trees."""
        spark = packed_df.sparkSession
        n_rows = self.binning.side.n_rows
        dtype = self.binning.layout
        fraction = 0.0
        sample = np.zeros(0, dtype)
        subtree_roots = []
        total_cost = 0
        if n_rows > region_rows:
            max_sample_rows = get_task_limit(spark, "broadcastBytes") / dtype.itemsize
            fraction = min(
                _SAMPLES_PER_REGION / region_rows, max_sample_rows / n_rows, 1
            )
            sample = unpack_records(
                packed_df.where(uniform(0, "row_id") < fraction)
                .select("_packed")
                .toArrow()[0]
                .chunks,
                dtype,
            )
        for tree_batch, config_ids in (
            (tree_batch, group)
            for tree_batch in self.stands
            for group in self._kindred(tree_batch)
        ):
            upper, rules = tree_batch.crowns[config_ids[0]], self.growths[config_ids[0]]
            train_idx = np.flatnonzero(sample["fold"] != tree_batch.fold)
            samples_by_node = {}
            paths = upper.paths()
            x = tree_batch.bins(sample[train_idx])
            draws = get_bootstrap_draws(rules, sample[train_idx])
            for nodes, row_idx, _ in upper.arrivals(x, upper.state == BUD, draws):
                unique_nodes, counts = np.unique(nodes, return_counts=True)
                samples_by_node.update(
                    zip(
                        unique_nodes.tolist(),
                        np.split(
                            train_idx[row_idx[np.argsort(nodes)]], counts.cumsum()
                        ),
                    )
                )
            for node in np.flatnonzero(upper.state == BUD).tolist():
                subtree_roots.append(
                    SubtreeRoot(
                        paths[node],
                        int(upper.trees.size[node]),
                        samples_by_node.get(node, train_idx[:0]),
                    )
                )
                total_cost += subtree_roots[-1].size * len(config_ids)
        tasks_per_core = total_cost // (
            _REGIONS_PER_TASK * region_rows * core_count(spark)
        )
        n_tasks = core_count(spark) * min(max(tasks_per_core, 1), _TASKS_PER_CORE)
        regions = iter(
            assign_regions(subtree_roots, n_rows, fraction, region_rows, n_tasks)
        )

        def attach_regions(tree_batch: Stand) -> list[UpperTrees]:
            assignments = {}
            for config_ids in self._kindred(tree_batch):
                states = tree_batch.crowns[config_ids[0]].state
                assignments |= dict.fromkeys(
                    config_ids,
                    np.array(
                        [next(regions) if state == BUD else -1 for state in states]
                    ),
                )
            return [
                upper._replace(region=assignments[config_id])
                for config_id, upper in enumerate(tree_batch.crowns)
            ]

        return self._replacing(chain.from_iterable(map(attach_regions, self.stands)))

    def _destinations(
        self, rows: np.ndarray, voting: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded chunks of (region keys, row indices), listing a row once for each region that needs it."""
        # A region that holds a whole tree needs every row.
        root_regions = np.concatenate(
            [upper.region[upper.trees.depth == 0] for _, upper, _ in self._crowns()]
        )
        full_tree_regions = np.unique(root_regions[root_regions >= 0])
        rows_by_key = defaultdict(list)
        all_idx = np.arange(len(rows))
        for region in full_tree_regions:
            scoring_only = np.all(
                [
                    rows["fold"] == tree_batch.fold
                    for tree_batch in self.stands_in(region)
                ],
                axis=0,
            )
            selected = all_idx if voting else all_idx[~scoring_only]
            yield 2 * region + scoring_only[selected], selected

        for tree_batch, is_scoring in product(self.stands, range(1 + voting)):
            root_masks = [
                (upper.region >= 0) & ~np.isin(upper.region, full_tree_regions)
                for upper in tree_batch.crowns
            ]
            if not any(map(np.any, root_masks)):
                continue
            subset_idx = np.flatnonzero(
                (rows["fold"] == tree_batch.fold) == is_scoring
            ).astype(np.min_scalar_type(len(rows)))
            x = blocked_transpose(tree_batch.bins(subset := rows.take(subset_idx))).T
            for upper, rules, root_mask in zip(
                tree_batch.crowns, self.growths, root_masks
            ):
                for nodes, row_idx, _ in upper.arrivals(
                    x,
                    root_mask,
                    None if is_scoring else get_bootstrap_draws(rules, subset),
                ):
                    starts = np.flatnonzero(np.diff(nodes, prepend=-1) != 0).tolist()
                    row_idx = subset_idx.take(row_idx)
                    for region, start, stop in zip(
                        upper.region[nodes[starts]].tolist(),
                        starts,
                        [*starts[1:], None],
                    ):
                        rows_by_key[2 * region + is_scoring].append(row_idx[start:stop])
        for region in sorted({key // 2 for key in rows_by_key}):
            selected = np.zeros((2, len(rows)), bool)
            for key, row_mask in enumerate(selected, 2 * region):
                row_mask[np.concatenate([all_idx[:0], *rows_by_key[key]])] = True
            row_idx = np.flatnonzero(selected[0] | selected[1])
            yield 2 * region + ~selected[0].take(row_idx), row_idx

    def _ballots(
        self, tree_batch: Stand, config_id: int, rows: np.ndarray, votes: np.ndarray
    ) -> pa.RecordBatch:
        has_votes = votes.any(axis=(1, 2))
        blocks, offsets = np.divmod(rows["number"][has_votes], _BLOCK_ROWS)
        records = np.zeros(len(blocks), self.vote_layout)
        records["place"], records["batch"], records["recipe"] = (
            offsets,
            tree_batch.batch,
            config_id,
        )
        records["values"][:, : votes.shape[1]] = np.ldexp(
            votes[has_votes], self.binning.vote_bits
        )
        return bundle_by_key(blocks, records)

    def _map_chunks(
        self,
        packed_df: DataFrame,
        func: Callable[[Wave, Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
        wave_bc: PortableBroadcast | None = None,
    ) -> DataFrame:
        wave_bc = wave_bc or PortableBroadcast(packed_df.sparkSession, self)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            wave = wave_bc.value
            return func(
                wave,
                _iter_record_chunks(
                    (batch["_packed"] for batch in batches), wave.binning.layout
                ),
            )

        return packed_df.select("_packed").mapInArrow(process_partition, BUNDLE_COLUMNS)


def _iter_record_chunks(
    columns: Iterable[pa.Array], dtype: np.dtype, chunk_bytes: int = _HELPING_BYTES
) -> Iterator[np.ndarray]:
    """Unpack the records of binary columns in chunks of bounded size."""
    buffer, buffered_bytes = [], 0
    for column in columns:
        buffer.append(column)
        buffered_bytes += column.nbytes
        if buffered_bytes >= chunk_bytes:
            yield unpack_records(buffer, dtype)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield unpack_records(buffer, dtype)
