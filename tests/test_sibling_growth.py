"""Test that direction forests built with bitmaps and sibling histogram subtraction match the row-based reference."""

import numpy as np
import pytest

from tickfold.kernels import trees
from tickfold.kernels.trees import ForestSettings, SplitRules, TreeGrower


@pytest.mark.parametrize("n_rows", [1, 99, 128, 1500])
@pytest.mark.parametrize("kind", ["noise", "signal", "tied", "one_class"])
@pytest.mark.parametrize(
    "options",
    [{}, {"max_depth": 3, "bootstrap": False, "max_features": "all"}],
    ids=str,
)
def test_bitmap_trees_match_row_based_trees(monkeypatch, n_rows, kind, options):
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, 6))
    if kind == "tied":
        x = np.rint(x[:, [0, 0, 1, 2, 3, 4]]) * [1, 1, 1, 0, 0, 0]
    y = (rng.normal(size=n_rows) + 5 * x[:, 0] * (kind == "signal") > 0) | (
        kind == "one_class"
    )

    def grow_forest():
        return TreeGrower(x, y[:, None]).grow(
            ForestSettings(min_split=64, **options), 10, np.random.default_rng(1)
        )

    monkeypatch.delattr(SplitRules, "grow")
    actual_forest = grow_forest()
    monkeypatch.setattr(SplitRules, "grow", SplitRules.grow_from_rows, raising=False)
    monkeypatch.setattr(trees._BitmapTreeBuilder, "suits", lambda *_: False)
    for actual, expected in zip(actual_forest, grow_forest()):
        np.testing.assert_array_equal(actual, expected)
