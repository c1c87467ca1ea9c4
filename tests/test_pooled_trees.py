"""Test pooled tree training against exhaustive search and across partition counts."""

from dataclasses import replace

import numpy as np
import pytest

from barflow.models import pooled_trees
from barflow.models.settings import ModelSettings

SETTINGS = ModelSettings(
    forest_trees=12, forest_depth=7, boosting_trees=26, boosting_depth=3
)
SPLIT_THRESHOLDS = np.tile(np.arange(7) + 0.5, (5, 1))


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(0)
    x = rng.integers(8, size=(3000, 5))
    return x, (x[:, 0] + x[:, 4] + rng.normal(0, 1, 3000) > 7).astype(np.uint8)


def create_blocks_rdd(spark, x, y, num_partitions):
    keys = np.random.default_rng(1).integers(2**32, size=len(y), dtype=np.uint32)
    index_chunks = np.array_split(np.arange(len(y)), 3)
    blocks = [
        pooled_trees.Block(
            x[indices].T.astype(np.uint8, order="C"), y[indices], keys[indices]
        )
        for indices in index_chunks
    ]
    return spark.sparkContext.parallelize(blocks, num_partitions)


def predict_with_exhaustive_tree(x, residual, depth):
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    candidate_splits = [
        column > threshold
        for column in x.T
        for threshold in SPLIT_THRESHOLDS[0]
        if 20 <= (column > threshold).sum() <= len(x) - 20
    ]
    predictions = np.full(len(x), residual.mean())
    if depth and candidate_splits:
        right_mask = min(
            candidate_splits,
            key=lambda split: sum(
                residual[mask].var() * mask.sum() for mask in (split, ~split)
            ),
        )
        for child_mask in (right_mask, ~right_mask):
            predictions[child_mask] = predict_with_exhaustive_tree(
                x[child_mask], residual[child_mask], depth - 1
            )
    return predictions


def test_forest_is_identical_across_partitionings_including_empty_partition(
    spark, sample
):
    x, y = sample
    forest, partitioned_forest = (
        pooled_trees.fit_forest(
            create_blocks_rdd(spark, x, y, n), SPLIT_THRESHOLDS, (1, 1), SETTINGS
        )
        for n in (1, 4)
    )
    assert all(map(np.array_equal, forest, partitioned_forest))
    assert (
        len(forest.roots) == 12 and np.mean((forest.leaf_sums(x, 7) > 0.5) == y) > 0.88
    )
    assert set(forest.importances(5).argsort()[-2:]) == {0, 4}


def test_boosting_matches_exhaustive_search_and_leaves_no_cached_rdds(spark, sample):
    x, y = sample
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    model = pooled_trees.fit_boosting(
        create_blocks_rdd(spark, x, y, 4), SPLIT_THRESHOLDS, SETTINGS
    )
    signed_labels = 2.0 * y - 1
    margin = predict_with_exhaustive_tree(x, signed_labels, 3)
    for _ in range(25):
        margin += 0.05 * predict_with_exhaustive_tree(
            x, 4 * signed_labels / (1 + np.exp(2 * signed_labels * margin)), 3
        )
    np.testing.assert_allclose(model.leaf_sums(x, 3), 2 * margin, atol=1e-7)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_deep_trees_route_rows_to_correct_leaves(spark, sample):
    x, y = sample
    settings = replace(SETTINGS, boosting_trees=1, boosting_depth=8)
    model = pooled_trees.fit_boosting(
        create_blocks_rdd(spark, x, y, 2), SPLIT_THRESHOLDS, settings
    )
    margin = model.leaf_sums(x, 8) / 2
    assert not np.array_equal(margin, model.leaf_sums(x, 6) / 2)
    assert all(
        (2.0 * y[margin == value] - 1).mean() == pytest.approx(value)
        for value in np.unique(margin)
    )


def test_sum_residuals_applies_previous_trees_only_to_rows_in_requested_nodes(
    sample, monkeypatch
):
    x, y = sample
    block = pooled_trees._ScoredBlock(
        x.T.astype(np.uint8, order="C"), y, np.zeros(len(y))
    )
    root = pooled_trees._Tree.root(0.0)
    count, residual_sum = next(
        pooled_trees._sum_residuals([], root, [0], True, 5, 8, [block])
    ).swapaxes(0, 1)
    stump = root.split(np.arange(5)[None], np.stack([count, count, residual_sum]), 20)
    original_advanced = pooled_trees._advanced
    scored_row_counts = []
    monkeypatch.setattr(
        pooled_trees,
        "_advanced",
        lambda *args: scored_row_counts.append(len(args[1].target))
        or original_advanced(*args),
    )
    is_left = stump.nodes_of(block.bins) == 1
    right_only_block = pooled_trees._ScoredBlock(
        *(array[..., ~is_left] for array in block)
    )
    ((count, _),) = next(
        pooled_trees._sum_residuals(
            [stump], stump, [1], False, 5, 8, [block, right_only_block]
        )
    )
    assert sum(scored_row_counts) == is_left.sum() < len(y)
    assert np.array_equal(
        count, [np.bincount(column, minlength=8) for column in x[is_left].T]
    )
