"""Tree training and prediction optimisations reduce work without changing the resulting trees."""

import numpy as np
import pytest

from tests.test_forests import LocalBinnedTable
from tickfold.kernels import trees as kernel
from tickfold.kernels.packing import BitPacking
from tickfold.kernels.trees import (
    ForestSettings,
    SplitRules,
    TreeLevel,
    TreeGrower,
    Trees,
)
from tickfold.models import crowns
from tickfold.models.stands import Stand, Wave


def make_noisy_table(settings):
    rng = np.random.default_rng(0)
    x = rng.integers(8, size=(4000, 4))
    return LocalBinnedTable(
        (x[:, 0] * x[:, 1] + x[:, 2] + rng.integers(30, size=4000)) // 30, x, settings
    )


def test_packed_sums_are_exact_despite_cumsum_overflow():
    values = np.random.default_rng(0).integers(
        [[0], [0], [0], [-9]], [[9], [2**50], [2**20], [9]], (4, 50_000)
    )
    sums = values.reshape(4, -1, 10).sum(axis=2)
    packing = BitPacking(values, sums.max(axis=1))
    words = packing.words(values)
    assert len(words) == 3
    np.testing.assert_array_equal(
        packing.lines(np.diff(words.cumsum(axis=1)[:, 9::10], prepend=0)), sums
    )


@pytest.mark.parametrize(
    "criterion, n_classes",
    [("gini", 2), ("gini", 9), ("entropy", 3), ("squared_error", 0)],
)
@pytest.mark.parametrize(
    "options",
    [{}, {"min_leaf": 4}, {"max_features": "all", "bootstrap": False, "max_depth": 9}],
)
@pytest.mark.parametrize("n_bins", [2, 50, 1000])
def test_trees_grown_from_sums_match_trees_grown_from_rows(
    monkeypatch, criterion, n_classes, options, n_bins
):
    rng = np.random.default_rng(n_bins)
    x = (rng.normal(size=(900, 6)) * [500, 20, 1, 1, 0, 0]).round()
    targets = (x[:, 0] / 500 + x[:, 2] + rng.normal(size=900))[:, None]
    grower = TreeGrower(
        x,
        targets // 1 % n_classes == np.arange(1, n_classes) if n_classes else targets,
        n_bins,
    )
    monkeypatch.setattr("tickfold.kernels.trees._SLAB", 1500)
    actual = grower.grow(
        ForestSettings(criterion, **options), 3, np.random.default_rng(0)
    )
    monkeypatch.setattr(SplitRules, "grow", SplitRules.grow_from_rows)
    np.testing.assert_equal(
        actual,
        grower.grow(ForestSettings(criterion, **options), 3, np.random.default_rng(0)),
    )


def test_rows_move_at_most_once_per_level_and_never_into_leaves(monkeypatch):
    moved_counts, original = [], TreeLevel._rearranged
    monkeypatch.setattr(
        TreeLevel,
        "_rearranged",
        lambda *args: moved_counts.append(len(args[2])) or original(*args),
    )
    trees = make_noisy_table(ForestSettings(min_split=50)).grown_whole()
    assert (
        0
        < sum(moved_counts)
        <= trees.size[(trees.depth > 0) & (trees.size >= 50)].sum()
    )


def test_bootstrap_samples_only_rows_reaching_selected_nodes(monkeypatch):
    table = make_noisy_table(ForestSettings(max_depth=4))
    trees = table.grown_whole()
    x = np.ascontiguousarray(table.rows["bins"])
    hash_counts = []
    scramble = crowns.scramble
    node_ids = np.arange(len(trees.size))
    state = np.where(trees.is_leaf(), crowns.BUD, crowns.SETTLED)
    upper_trees = crowns.UpperTrees(
        trees, node_ids.astype(np.uint64), trees.pruned(0, 2), state, node_ids % 5
    )
    monkeypatch.setattr(
        crowns, "scramble", lambda keys: hash_counts.append(keys.size) or scramble(keys)
    )
    ((nodes, row_ids, weights),) = upper_trees.arrivals(
        x, upper_trees.region == 0, table.rows["draw"]
    )

    leaves = trees.leaves(x)
    counts = np.searchsorted(
        crowns._POISSON_CDF,
        scramble(upper_trees.keys[:2, None] ^ table.rows["draw"]) >> 48,
    )
    sampled = (leaves % 5 == 0) & (counts > 0)
    assert sorted(zip(nodes, row_ids, weights)) == sorted(
        zip(leaves[sampled], np.nonzero(sampled)[1], counts[sampled])
    )
    assert sum(hash_counts) == np.count_nonzero(leaves % 5 == 0)


def test_limit_grid_prunes_once_per_limit(monkeypatch):
    trees = make_noisy_table(ForestSettings()).grown_whole()
    calls = []
    original = Trees.pruned
    limits = [(depth, size) for depth in (None, 3, 7) for size in (2, 30, 900)]
    monkeypatch.setattr(
        Trees, "pruned", lambda *args: calls.append(args) or original(*args)
    )
    np.testing.assert_equal(
        trees.stops(np.arange(len(trees.size)), limits),
        [original(trees, *limit) for limit in limits],
    )
    assert len(calls) == 5


def test_small_nodes_finish_before_next_large_node_starts(monkeypatch):
    sizes = []
    original = kernel._SumTreeBuilder._splits
    monkeypatch.setattr(kernel, "_SLAB", 500)
    monkeypatch.setattr(
        kernel._SumTreeBuilder,
        "_splits",
        lambda *args: sizes.append(args[1].size.max()) or original(*args),
    )
    make_noisy_table(ForestSettings(bootstrap=False)).grown_whole()
    assert sizes[0] == 4000 and min(sizes[: sizes.index(4000, 1)]) <= 8


@pytest.mark.parametrize("labels", ["spread", "rounded", "mostly_equal", "clustered"])
@pytest.mark.parametrize(
    "options",
    [{}, {"min_leaf": 5}, {"max_features": "all", "bootstrap": False, "max_depth": 9}],
)
@pytest.mark.parametrize("n_bins, slab", [(2, 2**16), (64, 2**16), (300, 3000)])
def test_gain_bounds_give_same_trees_without_computing_all_medians(
    monkeypatch, labels, options, n_bins, slab
):
    rng = np.random.default_rng(n_bins)
    x = (rng.normal(size=(2500, 6)) * [500, 20, 1, 1, 0, 0]).round()
    targets = x[:, 0] / 500 + x[:, 2] + rng.standard_cauchy(2500)
    targets = {
        "spread": targets,
        "rounded": targets.round(),
        "mostly_equal": np.where(rng.random(2500) < 0.4, 0.1, targets),
        "clustered": targets.round() + 1e-7 * rng.normal(size=2500),
    }[labels]
    grower = TreeGrower(x, targets[:, None], n_bins)
    settings = ForestSettings("absolute_error", **options)
    with monkeypatch.context() as patch:
        patch.setattr(kernel, "_SLAB", slab)
        patch.delattr(kernel, "_deviations_removed")
        actual = grower.grow(settings, 2, np.random.default_rng(0))
    monkeypatch.setattr(SplitRules, "grow", SplitRules.grow_from_rows)
    np.testing.assert_equal(actual, grower.grow(settings, 2, np.random.default_rng(0)))


def test_upper_trees_vote_without_routing_rows_to_frontier_nodes(monkeypatch):
    table = make_noisy_table(ForestSettings(max_depth=4))
    trees = table.grown_whole()
    x = np.ascontiguousarray(table.rows["bins"])
    node_ids = np.arange(len(trees.size))
    leaves = trees.leaves(x)
    is_frontier = trees.is_leaf() & (node_ids % 5 > 0)
    trees = trees._replace(value=trees.value * ~is_frontier[:, None])
    upper_trees = crowns.UpperTrees(
        trees,
        node_ids,
        trees.pruned(0, 2),
        np.where(is_frontier, crowns.BUD, crowns.SETTLED),
        is_frontier - 1,
    )
    routed = []
    original = crowns.UpperTrees._rows_by_node
    monkeypatch.setattr(
        crowns.UpperTrees,
        "_rows_by_node",
        lambda *args: routed.extend(original(*args)) or routed,
    )
    np.testing.assert_array_equal(
        upper_trees.own_votes(x, [(None, 2)])[:, 0], trees.value[leaves].sum(axis=0)
    )
    assert (
        0
        < sum(len(rows) for _, rows in routed)
        <= np.count_nonzero(~is_frontier[leaves])
    )


def test_rows_are_binned_once_for_all_configs_and_sent_once_per_region(monkeypatch):
    table = make_noisy_table(ForestSettings(max_depth=3, bootstrap=False))
    trees, rows = table.grown_whole(), table.rows
    rows["fold"], node_ids = np.arange(len(rows)) % 3, np.arange(len(trees.size))
    state = np.where(trees.is_leaf(), crowns.BUD, crowns.SETTLED)
    regions = np.where(trees.is_leaf(), node_ids % 5, -1)
    upper_trees = crowns.UpperTrees(
        trees, node_ids.astype(np.uint64), trees.pruned(0, 2), state, regions
    )
    wave = Wave(
        table.binning,
        None,
        [table.growth] * 6,
        [Stand(0, 0, np.zeros(4, np.uint8), [upper_trees] * 6)],
    )
    binned_counts, original = [], Stand.bins
    monkeypatch.setattr(
        Stand,
        "bins",
        lambda self, batch: binned_counts.append(len(batch)) or original(self, batch),
    )
    routed = [
        pair
        for keys, row_ids in wave._destinations(rows, voting=True)
        for pair in zip(keys, row_ids)
    ]

    keys = 2 * regions[trees.leaves(np.ascontiguousarray(rows["bins"]))] + (
        rows["fold"] == 0
    )
    assert sorted(routed) == sorted(
        {(key, row_id) for tree_keys in keys for row_id, key in enumerate(tree_keys)}
    )
    assert sum(binned_counts) == len(rows)
