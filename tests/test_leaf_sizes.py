"""Tests that trees differing only in minimum leaf size reuse upper splits and match independently grown trees."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from tests.test_whole_table_models import dataset
from tickfold.kernels.trees import (
    CLASS_CRITERIA,
    VALUE_CRITERIA,
    BinnedFeatures,
    ForestSettings,
    SplitRules,
    TreeLevel,
)
from tickfold.models.forest import ForestSearch


@pytest.mark.parametrize("criterion", CLASS_CRITERIA + VALUE_CRITERIA)
@pytest.mark.parametrize("n_rows", [1, 9, 3000])
@pytest.mark.parametrize("tied", [False, True])
def test_regrown_trees_match_trees_grown_from_scratch(criterion, n_rows, tied):
    rng = np.random.default_rng(n_rows)
    x = rng.integers(3 if tied else 64, size=(n_rows, 6)) * [
        1,
        1,
        1,
        1,
        1 - tied,
        1 - tied,
    ]
    y = x[:, 0] / max(x.max(), 1) + rng.normal(scale=0.5, size=n_rows)
    y = 1.0 * (y > 0.5) if criterion in CLASS_CRITERIA else y.round(0 if tied else 9)
    bins = BinnedFeatures.of(x[y.argsort()].astype(np.uint8))
    targets = np.sort(y)[None]
    rules = SplitRules.of(
        ForestSettings(criterion), np.zeros((6, 64)), (y.min(), y.max()), n_rows, 0
    )
    row_idx = np.tile(np.arange(n_rows), 3)
    keys = rng.integers(2**64, size=3, dtype=np.uint64)
    depth = np.arange(3)
    level = TreeLevel(
        np.full(3, n_rows),
        row_idx,
        rules.amounts(targets, row_idx, rng.integers(1, 4, len(row_idx))),
    )
    trees = rules.grow(bins, level, keys, depth)
    for limits in (
        {"min_leaf": 2},
        {"min_leaf": 5},
        {"min_leaf": 6, "min_split": 40, "max_depth": 7},
    ):
        stricter_rules = rules._replace(settings=replace(rules.settings, **limits))
        trees = stricter_rules.regrow(trees, bins, level, keys)
        for actual, expected in zip(
            trees, stricter_rules.grow(bins, level, keys, depth)
        ):
            np.testing.assert_array_equal(actual, expected)


def test_search_reuses_root_splits_across_leaf_sizes(spark, monkeypatch):
    data = dataset(spark, classifies=False)
    grid = {"n_trees": [4], "min_leaf": [5, 2]}
    depths = []
    grow = SplitRules.grow
    search = ForestSearch(data, grid)
    actual = search.out_of_fold().where("candidate = 0").collect()
    assert sorted(actual) == sorted(
        ForestSearch(data, grid | {"min_leaf": [5]}).out_of_fold().collect()
    )

    (tree_batch,), chunks = (
        search._waves(search._forests, [0]),
        search._packed.select("_packed").toArrow()[0].chunks,
    )
    monkeypatch.setattr(
        SplitRules, "grow", lambda *args: depths.extend(args[-1]) or grow(*args)
    )
    for region, tree_group in product(range(tree_batch.n_regions), tree_batch.stands):
        list(tree_batch.grown(region, chunks, tree_group))
    assert 4 <= depths.count(0) < 8
