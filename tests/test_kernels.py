"""Tests of the executor-side numerical kernels against brute-force or textbook implementations."""

from itertools import islice, product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tickfold.kernels import quadratic
from tickfold.kernels.covariance import (
    RiskModel,
    find_candidate_pairs,
    pairwise_correlation,
)
from tickfold.kernels.dual import DualSolver
from tickfold.kernels.network import Network, NetworkSettings, StepParams
from tickfold.kernels.quadratic import allocate_greedily, solve_bounded
from tickfold.kernels.trees import (
    CLASS_CRITERIA,
    VALUE_CRITERIA,
    ForestSettings,
    TreeGrower,
)
from tickfold.models.forest_grid import ForestGrid
from tickfold.models.search import expand_grid
from tickfold.plans.tuning import FOREST_GRID

rng_strategy = st.integers(0, 2**32).map(np.random.default_rng)
bounds = st.sampled_from([(0.0, 1.0), (0.0, 0.5), (-0.3, 0.6), (0.02, 0.9)])
deterministic_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)


def solve_one(covariance, reward, lower, upper):
    return solve_bounded(
        covariance[None], reward[None, None], np.array([[lower]]), np.array([[upper]])
    )[0, 0]


def brute_force_min_cost(covariance, reward, lower, upper):
    """Return the minimum cost over all combinations of active bound constraints."""
    p, costs = len(reward), []
    for active_bounds in product((lower, upper, None), repeat=p):
        kkt = np.block([[covariance, np.ones((p, 1))], [np.ones((1, p)), 0]])
        rhs = np.append(reward, 1)
        for i, bound in enumerate(active_bounds):
            if bound is not None:
                kkt[i], rhs[i] = np.eye(p + 1)[i], bound
        w = np.linalg.lstsq(kkt, rhs)[0][:p]
        if (
            abs(w.sum() - 1) < 1e-10
            and lower - 1e-10 <= w.min()
            and w.max() <= upper + 1e-10
        ):
            costs.append(w @ covariance @ w / 2 - reward @ w)
    return min(costs)


def test_weights_match_hand_computed_values():
    np.testing.assert_allclose(
        solve_one(np.diag([1.0, 4.0]), np.zeros(2), 0.0, 1.0), [0.8, 0.2]
    )
    np.testing.assert_allclose(
        solve_one(np.diag([1.0, 4.0]), np.zeros(2), 0.0, 0.6), [0.6, 0.4]
    )
    np.testing.assert_allclose(
        solve_one(np.diag([1.0, 4.0]), np.zeros(2), -1e18, 1e18), [0.8, 0.2]
    )
    np.testing.assert_allclose(
        allocate_greedily(np.array([2, 3, 2]), np.zeros(1), np.full(1, 0.5)),
        [0.5, 0.5, 0],
    )


@deterministic_settings
@given(
    rng_strategy,
    st.integers(2, 4),
    st.integers(1, 6),
    bounds,
    st.sampled_from([0, 0.1, 5]),
)
def test_active_set_matches_brute_force_even_with_singular_covariance(
    rng, p, rank, limits, return_weight
):
    factor = rng.normal(size=(rank, p))
    covariance = factor.T @ factor / rank
    reward = return_weight * rng.normal(size=p)
    w = solve_one(covariance, reward, *limits)
    assert w.sum() == pytest.approx(1) and limits[0] <= w.min() and w.max() <= limits[1]
    assert w @ covariance @ w / 2 - reward @ w == pytest.approx(
        brute_force_min_cost(covariance, reward, *limits), abs=1e-9
    )


@deterministic_settings
@given(
    rng_strategy,
    st.integers(3, 45),
    st.integers(5, 30),
    bounds,
    st.sampled_from([0, 0.1, 5]),
)
def test_blockwise_dual_solver_matches_active_set(rng, p, n, limits, return_weight):
    returns = rng.normal(size=(n, p)) + rng.normal(size=(n, 1))
    risk = RiskModel.ledoit_wolf(returns[None], p)
    initial_state = (
        np.append(np.zeros(n), -1 / p),
        np.zeros(n + 1),
        1.0,
        False,
        np.nan,
        np.nan,
    )
    solver = DualSolver(
        n, n, risk.scale[0], risk.ridge[0], 0.2, return_weight, *limits, *initial_state
    )
    blocks = [solver.block(part, None) for part in np.array_split(returns, 3, axis=1)]
    for _ in range(100):
        solver = (
            solver if solver.done else solver.advanced(sum(map(solver.sums, blocks)))
        )
    expected = solve_one(
        0.2 * risk.matrix()[0], return_weight * returns.mean(axis=0), *limits
    )
    assert solver.done
    np.testing.assert_allclose(
        np.concatenate([solver.weights(block) for block in blocks]), expected, atol=1e-9
    )


@deterministic_settings
@given(rng_strategy, st.integers(3, 12), st.integers(1, 12))
def test_shrinkage_matches_reference_with_more_or_fewer_assets_than_dates(rng, n, p):
    returns = rng.normal(size=(n, p)) * rng.uniform(0.1, 3, p)
    expected = brute_force.ledoit_wolf(pd.DataFrame(returns))
    risk = RiskModel.ledoit_wolf(returns[None], p)
    np.testing.assert_allclose(risk.matrix()[0], expected, atol=1e-12)
    np.testing.assert_allclose(risk.condition(), brute_force.condition(expected))


@deterministic_settings
@given(rng_strategy)
def test_correlations_use_pairwise_complete_observations(rng):
    values = np.where(
        rng.random((12, 6)) < 0.4, np.nan, 1e6 + rng.integers(3, size=(12, 6))
    )
    count, correlation = pairwise_correlation(values, values)
    np.testing.assert_allclose(
        correlation, pd.DataFrame(values - 1e6).corr(), atol=1e-12
    )
    assert (count.diagonal() == pd.DataFrame(values).count()).all()


@deterministic_settings
@given(rng_strategy, st.sampled_from([-0.2, 0.3, 0.8]), st.sampled_from([0, 0.02, 0.4]))
def test_correlation_bound_keeps_all_pairs_meeting_threshold(
    rng, threshold, missing_rate
):
    values = rng.standard_t(2, size=(30, 40)) + 3 * rng.standard_t(2, size=(30, 1))
    values[rng.random(values.shape) < missing_rate] = np.nan
    assert find_candidate_pairs(values, values, threshold)[
        pairwise_correlation(values, values)[1] >= threshold
    ].all()


def test_correlation_bound_prunes_most_weak_pairs_despite_missing_values():
    rng = np.random.default_rng(8)
    values = rng.normal(size=(250, 400)) + 0.7 * rng.normal(size=(250, 1))
    values[
        (rng.random((250, 3)) < 0.03)[:, np.arange(400) % 3]
        | (rng.random(values.shape) < 0.005)
    ] = np.nan
    assert find_candidate_pairs(values, values, 0.8).mean() < 0.01


def test_solver_raises_at_iteration_limit(monkeypatch):
    monkeypatch.setattr(quadratic, "STEPS_PER_ASSET", 0)
    with pytest.raises(RuntimeError, match="did not settle"):
        solve_one(np.diag([1.0, 4.0]), np.zeros(2), 0.0, 1.0)


def impurity(criterion, labels):
    if criterion == "squared_error":
        return len(labels) * labels.var()
    if criterion == "absolute_error":
        return abs(labels - np.median(labels)).sum()
    probs = np.unique(labels, return_counts=True)[1] / len(labels)
    return len(labels) * (
        1 - probs @ probs if criterion == "gini" else -probs @ np.log(probs)
    )


@pytest.mark.parametrize("criterion", CLASS_CRITERIA + VALUE_CRITERIA)
@deterministic_settings
@given(rng_strategy, st.integers(1, 8), st.booleans())
def test_stump_selects_minimum_impurity_split(
    criterion, rng, min_leaf, continuous_labels
):
    x, labels = rng.integers(12, size=(40, 3)).astype(float), rng.integers(3, size=40)
    if continuous_labels and criterion in VALUE_CRITERIA:
        labels = rng.standard_t(2, size=40)
    targets = (
        labels[:, None] if criterion in VALUE_CRITERIA else labels[:, None] == [1, 2]
    )
    config = ForestSettings(
        criterion, max_depth=1, min_leaf=min_leaf, max_features="all", bootstrap=False
    )
    leaves = TreeGrower(x, targets).grow(config, 1, rng).leaves(x)[0]
    splits = (x[:, feature] <= value for feature in range(3) for value in range(12))
    min_impurity = min(
        impurity(criterion, labels[left]) + impurity(criterion, labels[~left])
        for left in splits
        if min_leaf <= left.sum() <= 40 - min_leaf
    )
    assert sum(
        impurity(criterion, labels[leaves == leaf]) for leaf in set(leaves)
    ) == pytest.approx(min_impurity)


@pytest.mark.parametrize(
    ("criterion", "summary"), [("squared_error", "mean"), ("absolute_error", "median")]
)
def test_trees_respect_size_limits_and_leaves_predict_mean_or_median(
    criterion, summary
):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 4))
    y = rng.normal(size=500)
    config = ForestSettings(criterion, min_split=30, min_leaf=4, bootstrap=False)
    trees = TreeGrower(x, y[:, None]).grow(config, 3, rng)
    assert (
        trees.size[~trees.is_leaf()].min() >= 30 > trees.size[trees.is_leaf()].max()
        and trees.size.min() >= 4
    )
    for leaves in trees.leaves(x):
        np.testing.assert_allclose(
            trees.value[leaves, 0],
            pd.Series(y).groupby(leaves).transform(summary),
            atol=1e-12,
        )


def test_pruned_deep_tree_matches_shallow_tree():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 1))
    y = rng.normal(size=(400, 1))
    deep, shallow = (
        TreeGrower(x, y).grow(
            ForestSettings("squared_error", **limits), 5, np.random.default_rng(2)
        )
        for limits in ({}, {"max_depth": 4, "min_split": 25})
    )
    np.testing.assert_allclose(
        deep.value[deep.pruned(4, 25)[deep.leaves(x)]], shallow.value[shallow.leaves(x)]
    )


def test_grid_shares_trees_and_averages_votes_per_forest():
    forests = [ForestSettings(**candidate) for candidate in expand_grid(FOREST_GRID)]
    grid = ForestGrid(forests, n_features=30)
    assert (len(forests), len(grid.recipes), sum(map(len, grid.batches))) == (
        324,
        12,
        200,
    )
    votes = np.zeros((1, *grid.shape, 1))
    for (batch_idx, batch), (config_idx, config) in product(
        enumerate(grid.batches), enumerate(grid.recipes)
    ):
        for limit_idx, (depth, _) in enumerate(grid.recipes[config]):
            votes[0, batch_idx, config_idx, limit_idx] = sum(batch) + len(batch) * (
                100 * config.min_leaf + (depth or 0)
            )
    expected = [
        (f.n_trees - 1) / 2 + 100 * f.min_leaf + (f.max_depth or 0) for f in forests
    ]
    np.testing.assert_allclose(grid.mean_votes(votes).ravel(), expected)


@pytest.mark.parametrize("activation", ["relu", "tanh", "logistic"])
@pytest.mark.parametrize("classifies", [True, False])
def test_training_step_matches_numerical_gradient(activation, classifies):
    rng = np.random.default_rng(4)
    network = Network(NetworkSettings((4, 3), activation, "sgd"), 3, 2, classifies)
    x = rng.normal(size=(8, 3))
    targets = np.eye(2)[rng.integers(2, size=8)]
    initial = network.initial_weights(rng)
    updated = initial.copy()
    list(
        islice(network.train(updated, x, targets, StepParams(rate=1.0, l2=0.0), rng), 1)
    )

    def mean_loss(weights):
        return network.total_loss(network.predict(weights, x), targets) / len(x)

    gradient = [
        (mean_loss(initial + eps) - mean_loss(initial - eps)) / 2e-6
        for eps in 1e-6 * np.eye(len(initial))
    ]
    np.testing.assert_allclose(initial - updated, gradient, atol=1e-5)


@pytest.mark.parametrize("n_outputs", [1, 3])
def test_stacked_training_matches_individual_training(n_outputs):
    rng = np.random.default_rng(5)
    network = Network(
        NetworkSettings((6, 4), batch_size=20), 3, n_outputs, classifies=n_outputs > 1
    )
    x = rng.normal(size=(50, 3))
    targets = np.eye(3)[rng.integers(3, size=50), :n_outputs]
    params = [StepParams(0.01, 0.0), StepParams(0.01, 5.0), StepParams(0.002, 0.0)]
    initial = network.initial_weights(rng)
    stacked = np.tile(initial, (3, 1))
    individual = np.tile(initial, (3, 1))
    for weights, step_params in [
        (stacked, StepParams(*zip(*params))),
        *zip(individual, params),
    ]:
        list(
            islice(
                network.train(
                    weights, x, targets, step_params, np.random.default_rng(0)
                ),
                10,
            )
        )
    np.testing.assert_allclose(stacked, individual, atol=1e-5)
    assert np.linalg.norm(stacked[1]) < np.linalg.norm(stacked[0])
