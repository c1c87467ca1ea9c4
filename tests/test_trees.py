"""Unit tests for the NumPy random forest and gradient boosting implementations."""

from dataclasses import replace

import numpy as np
import pytest

from barflow.models import trees
from barflow.models.settings import DEFAULT_SETTINGS


@pytest.fixture(scope="module")
def sample():
    """Return features and noisy labels that depend on an interaction of the first two features."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 9))
    return x, ((x[:, 0] * x[:, 1] > 0) ^ (rng.random(3000) < 0.05)).astype(float)


def get_leaf_indices(model, x, depth):
    """Return each row's leaf index in each tree, using a non-vectorized traversal."""

    def traverse(node, row):
        for _ in range(depth):
            node = model.left_child[node] + (
                row[model.split_feature[node]] > model.threshold[node]
            )
        return node

    return np.array([[traverse(root, row) for row in x] for root in model.roots])


def test_forest_and_boosting_learn_feature_interaction(sample):
    x, y = sample
    forest = trees.fit_forest(x[:2000], y[:2000], np.ones(2000), DEFAULT_SETTINGS)
    boosted, bias = trees.fit_boosting(x[:2000], y[:2000], DEFAULT_SETTINGS)
    assert len(forest.roots) == len(boosted.roots) == 200
    assert np.mean((forest.leaf_sums(x[2000:], 10) > 0.5) == y[2000:]) > 0.88
    assert np.mean((bias + boosted.leaf_sums(x[2000:], 5) > 0) == y[2000:]) > 0.88
    for model in (forest, boosted):
        assert model.importances(9).sum() == pytest.approx(1)
        assert set(model.importances(9).argsort()[-2:]) == {0, 1}


def test_depth_and_leaf_size_are_respected(sample):
    x, y = (array[:600] for array in sample)
    model, _ = trees.fit_boosting(x, y, replace(DEFAULT_SETTINGS, boosting_trees=10))
    leaves = get_leaf_indices(model, x, 5)
    assert np.isinf(model.threshold[leaves]).all()
    assert np.unique(leaves, return_counts=True)[1].min() >= 20
    np.testing.assert_allclose(
        model.node_value[leaves].sum(axis=0), model.leaf_sums(x, 5)
    )


def test_boosting_splits_match_exhaustive_search():
    rng = np.random.default_rng(1)
    x = rng.integers(6, size=(500, 4)).astype(float)
    y = (x[:, 2] + x[:, 0] + rng.normal(0, 2, 500) > 5).astype(float)
    model, _ = trees.fit_boosting(x, y, replace(DEFAULT_SETTINGS, boosting_trees=1))

    def check_subtree(node, mask):
        if model.left_child[node] == node:
            newton_step = (y[mask].mean() - y.mean()) / (y.mean() * (1 - y.mean()))
            assert model.node_value[node] == pytest.approx(0.05 * newton_step)
            return
        splits = [
            (mask & (column <= threshold), mask & (column > threshold))
            for column in x.T
            for threshold in range(5)
        ]
        errors = [
            sum(y[side].var() * side.sum() for side in sides)
            for sides in splits
            if min(map(np.sum, sides)) >= 20
        ]
        assert model.gain[node] == pytest.approx(
            y[mask].var() * mask.sum() - min(errors)
        )
        goes_right = x[:, model.split_feature[node]] > model.threshold[node]
        check_subtree(model.left_child[node], mask & ~goes_right)
        check_subtree(model.left_child[node] + 1, mask & goes_right)

    check_subtree(0, np.ones(500, bool))


def test_class_weights_balance_minority_class_and_constant_features_are_not_split():
    y = (np.arange(400) % 10 == 0).astype(float)
    model = trees.fit_forest(
        np.ones((400, 4)), y, np.where(y == 1, 5, 5 / 9), DEFAULT_SETTINGS
    )
    assert model.leaf_sums(np.ones((1, 4)), 10)[0] == pytest.approx(0.5, abs=0.02)
    assert not model.importances(4).any()


def test_fit_succeeds_with_two_rows():
    x = np.array([[0.0], [1.0]])
    y = np.array([0.0, 1.0])
    assert trees.fit_forest(x, y, np.ones(2), DEFAULT_SETTINGS).leaf_sums(
        x, 10
    ) == pytest.approx(0.5, abs=0.1)
    assert trees.fit_boosting(x, y, DEFAULT_SETTINGS)[0].leaf_sums(
        x, 5
    ) == pytest.approx(0)


def test_batched_boosting_matches_individual_fits(sample):
    settings = replace(DEFAULT_SETTINGS, boosting_trees=20)
    xs, ys = (np.split(array, [30, 100, 700]) for array in sample)
    for x, y, (batch_model, batch_bias) in zip(
        xs, ys, trees.fit_boosting_batch(xs, ys, settings)
    ):
        expected_model, expected_bias = trees.fit_boosting(x, y, settings)
        assert batch_bias == expected_bias and all(
            map(np.array_equal, batch_model, expected_model)
        )


def test_batched_forests_match_individual_fits(sample):
    settings = replace(DEFAULT_SETTINGS, forest_trees=40)
    xs, ys = (np.split(array, [1200, 1230, 1300, 2000, 2002]) for array in sample)
    weights = [np.where(y == 1, 0.7 + i, 1.9) for i, y in enumerate(ys)]
    for x, y, weight, batch_model in zip(
        xs, ys, weights, trees.fit_forest_batch(xs, ys, weights, settings), strict=True
    ):
        assert len(batch_model.roots) == 40
        assert all(
            map(np.array_equal, batch_model, trees.fit_forest(x, y, weight, settings))
        )


def test_batched_forests_share_one_split_search_per_level(sample, monkeypatch):
    class_splits, calls = trees._class_splits, []
    monkeypatch.setattr(
        trees, "_class_splits", lambda *args: calls.append(1) or class_splits(*args)
    )
    xs, ys = (np.split(array, 4) for array in sample)
    trees.fit_forest_batch(
        xs,
        ys,
        [np.ones(750)] * 4,
        replace(DEFAULT_SETTINGS, forest_trees=20, forest_depth=3),
    )
    assert len(calls) == 3


def test_rounded_and_exact_residuals_select_same_splits_including_ties(
    sample, monkeypatch
):
    x, y = (array[:400] for array in sample)
    x = np.hstack([x, -x, x.round()])
    settings = replace(DEFAULT_SETTINGS, boosting_trees=40)
    approx_model = trees.fit_boosting(x, y, settings)[0]
    likely_splits = trees._likely_splits
    monkeypatch.setattr(
        trees,
        "_likely_splits",
        lambda *args: (*likely_splits(*args)[:2], np.arange(len(args[0]))),
    )
    exact_model = trees.fit_boosting(x, y, settings)[0]
    assert all(map(np.array_equal, approx_model[:-1], exact_model[:-1]))
    np.testing.assert_allclose(approx_model.gain, exact_model.gain, rtol=1e-6)


def test_boosting_ranks_few_splits_in_double_precision(sample, monkeypatch):
    find_candidates = trees._contenders
    candidate_fractions = []

    def spy_find_candidates(sums, *args):
        candidate_indices = find_candidates(sums, *args)
        candidate_fractions.append(len(candidate_indices) / sums.size)
        return candidate_indices

    monkeypatch.setattr(trees, "_contenders", spy_find_candidates)
    trees.fit_boosting(*sample, DEFAULT_SETTINGS)
    assert np.mean(candidate_fractions) < 0.05


@pytest.mark.parametrize(
    "n_rows, min_leaf", [(39, 20), (40, 20), (300, 1), (400, 20), (20_000, 20)]
)
def test_single_precision_screening_does_not_change_boosted_model(
    monkeypatch, n_rows, min_leaf
):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(n_rows, 4))
    y = ((x[:, 0] > 0.5) | (rng.random(n_rows) < 0.1)).astype(float)
    x = np.hstack([x, -x, x.round()])
    settings = replace(DEFAULT_SETTINGS, boosting_trees=30, min_leaf=min_leaf)
    screened_model = trees.fit_boosting(x, y, settings)[0]
    monkeypatch.setattr(trees, "_contenders", lambda sums, *_: np.arange(sums.size))
    assert all(
        map(np.array_equal, screened_model, trees.fit_boosting(x, y, settings)[0])
    )


def test_forest_adds_each_sample_to_one_histogram_per_candidate_feature(
    sample, monkeypatch
):
    x, y = sample
    bincount, input_sizes = np.bincount, []
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: input_sizes.append(len(args[0]))
        or bincount(*args, **kwargs),
    )
    trees.fit_forest(
        x,
        y,
        np.ones(len(y)),
        replace(DEFAULT_SETTINGS, forest_trees=20, forest_depth=1),
    )
    # Each tree counts every bootstrap draw once, then sums the in-bag rows (under 70% of all rows) for three features.
    assert sum(input_sizes) < 20 * len(y) * (1 + 3 * 0.7)


@pytest.mark.parametrize("n_rows", [500, 140_000])
def test_forest_tree_matches_exhaustive_search_on_weighted_bootstrap_sample(n_rows):
    rng = np.random.default_rng(2)
    x = rng.integers(8, size=n_rows).astype(float)
    y = (x + rng.normal(0, 3, n_rows) > 1).astype(float)
    class_weight = np.where(y == 1, 0.7, 1.9)
    model = trees.fit_forest(
        x[:, None], y, class_weight, replace(DEFAULT_SETTINGS, forest_trees=1)
    )
    bootstrap_indices = np.random.default_rng(DEFAULT_SETTINGS.seed).integers(
        n_rows, size=n_rows
    )
    weight = np.bincount(bootstrap_indices, minlength=n_rows) * class_weight

    def weighted_sse(mask):
        return weight[mask] @ (y[mask] - np.average(y[mask], weights=weight[mask])) ** 2

    def check_subtree(node, mask):
        splits = [
            (mask & (x <= threshold), mask & (x > threshold)) for threshold in range(7)
        ]
        gains = [
            weighted_sse(mask) - sum(map(weighted_sse, sides))
            for sides in splits
            if min(map(np.sum, sides)) >= 20
        ]
        assert model.gain[node] == pytest.approx(max(gains, default=0))
        assert model.node_value[node] == pytest.approx(
            np.average(y[mask], weights=weight[mask])
        )
        if model.left_child[node] != node:
            check_subtree(model.left_child[node], mask & (x <= model.threshold[node]))
            check_subtree(
                model.left_child[node] + 1, mask & (x > model.threshold[node])
            )

    check_subtree(0, weight > 0)
