"""Distributed, histogram-based training of tree ensembles.

Rows stay partitioned across tasks, at one byte per feature. For each tree level, tasks aggregate their rows into
histograms, Spark merges them, and splits are chosen from the totals. No per-row state is stored for individual trees:
a row's bootstrap count is derived from its key, and its node from the existing splits. All sums are exact, so the
fitted model is independent of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from barflow.models.settings import ModelSettings
from barflow.models.trees import Trees, take_unchecked

# Maps 16 random bits to a row's bootstrap count, which follows a Poisson distribution with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)

# The top levels have so few splits that whole-column comparisons are faster than per-row lookups.
_TOP_LEVELS = 5

# Boosting intervals, in trees, for re-caching the margins and for recomputing them from the training set.
# Recomputing keeps the RDD lineage short without checkpointing.
_TREES_PER_CACHE, _TREES_PER_LINEAGE = 3, 24

# Every level of every tree reads the cached blocks, and a serialized cache would decompress them each time.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Residuals are quantized to multiples of this step so that their sums are order-independent.
_RESIDUAL_STEP = 2.0**-28

# A gain per unit of weight below this threshold is treated as floating-point noise.
_EPSILON = 1e-20


class Block(NamedTuple):
    """A batch of training rows: bin indices of shape (n_features, n_rows), labels and 32-bit row hashes."""

    bins: np.ndarray
    target: np.ndarray
    key: np.ndarray


class _ScoredBlock(NamedTuple):
    """A block's bin indices and labels, with each row's current boosting margin (half the log odds)."""

    bins: np.ndarray
    target: np.ndarray
    margin: np.ndarray


class _Tree(NamedTuple):
    """A partially grown tree over binned features, laid out like `Trees`. ``open_nodes`` are the splittable leaves."""

    feature: np.ndarray
    last_left_bin: np.ndarray
    left_child: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    size: np.ndarray
    open_nodes: np.ndarray
    depth: int

    @staticmethod
    def root(value: float) -> _Tree:
        return _Tree(
            *(np.array([x]) for x in (0, np.iinfo(int).max, 0, value, 0.0, 0.0, 0)),
            depth=0,
        )

    def nodes_of(
        self, bins: np.ndarray, row_idx: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the current leaf index for each row in a block, or only for the rows in `row_idx`."""
        node, level_nodes = np.zeros(bins.shape[1], np.uint8), [0]
        feature, last_left_bin, left_child = (
            array[: 2**_TOP_LEVELS].tolist() for array in self[:3]
        )
        for _ in range(_TOP_LEVELS):
            parents = [
                node_id for node_id in level_nodes if left_child[node_id] != node_id
            ]
            for parent in parents:
                child_offset = (bins[feature[parent]] > last_left_bin[parent]).view(
                    np.uint8
                )
                child_offset += left_child[parent] - parent
                child_offset *= (node == parent).view(np.uint8)
                node += child_offset
            level_nodes = [
                left_child[parent] + side for parent in parents for side in (0, 1)
            ]
        node = node if row_idx is None else take_unchecked(node, row_idx).astype(int)
        if self.depth > _TOP_LEVELS:
            row_idx = np.arange(len(node)) if row_idx is None else row_idx
            feature_offsets = self.feature * bins.shape[1]
            for _ in range(self.depth - _TOP_LEVELS):
                goes_right = take_unchecked(
                    bins, take_unchecked(feature_offsets, node) + row_idx
                ) > take_unchecked(self.last_left_bin, node)
                node = take_unchecked(self.left_child, node) + goes_right
        return node

    def split(
        self, candidate_features: np.ndarray, histograms: np.ndarray, min_leaf: int
    ) -> _Tree:
        """Return a new tree with each open node split to maximize the reduction in squared error.

        `histograms` holds row counts, weights and weighted targets, each by open node, candidate feature and bin.
        """
        left_stats = histograms.cumsum(axis=3).reshape(3, len(candidate_features), -1)
        node_stats = left_stats[:, :, -1:]
        (left_count, left_weight, left_sum), (node_count, node_weight, node_sum) = (
            left_stats,
            node_stats,
        )
        mean = np.divide(
            node_sum,
            node_weight,
            out=self.value[self.open_nodes, None],
            where=node_weight > 0,
        )
        is_valid = (left_count >= min_leaf) & (left_count <= node_count - min_leaf)
        centered_sum = left_sum - left_weight * mean
        gains = np.divide(
            centered_sum**2 * node_weight,
            left_weight * (node_weight - left_weight),
            out=np.zeros_like(left_weight),
            where=is_valid,
        )

        split_idx = np.flatnonzero(gains.max(axis=1) > _EPSILON * node_weight.ravel())
        best_idx = gains.argmax(axis=1)[split_idx]
        parents = self.open_nodes[split_idx]
        child_stats = np.stack(
            [
                left_stats[:, split_idx, best_idx],
                node_stats[:, split_idx, 0] - left_stats[:, split_idx, best_idx],
            ],
            axis=2,
        )
        child_count, child_weight, child_sum = child_stats.reshape(
            3, 2 * len(split_idx)
        )
        children = len(self.value) + np.arange(len(child_count))
        zeros = np.zeros(len(child_count), int)
        leaves = (
            zeros,
            zeros + np.iinfo(int).max,
            children,
            child_sum / child_weight,
            zeros,
            child_count,
        )
        new_tree = _Tree(
            *map(np.concatenate, zip(self, leaves)),
            children[child_count >= 2 * min_leaf],
            self.depth + 1,
        )
        candidate_idx, new_tree.last_left_bin[parents] = np.divmod(
            best_idx, histograms.shape[3]
        )
        new_tree.feature[parents], new_tree.left_child[parents] = (
            candidate_features[split_idx, candidate_idx],
            children[::2],
        )
        new_tree.value[self.open_nodes], new_tree.gain[parents] = (
            mean.ravel(),
            gains[split_idx, best_idx],
        )
        return new_tree

    def scaled(self, factor: float) -> _Tree:
        return self._replace(value=factor * self.value)

    def over_values(self, cuts: np.ndarray) -> Trees:
        """Convert to `Trees`, replacing bin indices with thresholds on the raw feature values."""
        is_leaf = self.left_child == np.arange(len(self.value))
        threshold = np.where(
            is_leaf,
            np.inf,
            cuts[self.feature, np.where(is_leaf, 0, self.last_left_bin)],
        )
        return Trees(
            np.zeros(1, int),
            self.feature,
            threshold,
            self.left_child,
            self.value,
            self.gain,
        )


def fit_forest(
    blocks: RDD[Block],
    cuts: np.ndarray,
    class_weights: Sequence[float],
    settings: ModelSettings,
) -> Trees:
    """Fit a random forest on bootstrap samples. A row's leaf values sum to its probability of class 1.

    Each Spark job grows all trees by one level. Each node considers a random subset of sqrt(n_features) features.
    """
    forest = dict.fromkeys(range(settings.forest_trees), _Tree.root(0.5))
    n_features = len(cuts)
    n_bins = cuts.shape[1] + 1
    n_partitions = blocks.getNumPartitions()
    for _ in range(settings.forest_depth):
        active_trees = {
            tree_id: tree for tree_id, tree in forest.items() if len(tree.open_nodes)
        }
        if not active_trees:
            break
        partial_counts = blocks.mapPartitions(
            partial(_count_classes, active_trees, n_bins, settings.seed)
        ).partitionBy(n_partitions)
        totals = partial_counts.reduceByKey(
            partial(np.add, dtype=np.int64), n_partitions
        )
        forest.update(
            totals.map(
                partial(
                    _split_by_gini, active_trees, n_features, class_weights, settings
                )
            ).collect()
        )
        partial_counts.cleanShuffleDependencies()
    return Trees.join(
        [tree.scaled(1 / len(forest)).over_values(cuts) for tree in forest.values()]
    )


def _sample_candidate_features(
    tree_id: int, tree: _Tree, n_features: int, seed: int
) -> np.ndarray:
    """Sample the candidate features for each open node. Seeded so that every task gets the same sample."""
    rng = np.random.default_rng([seed, tree_id, tree.depth + 1])
    return rng.random((len(tree.open_nodes), n_features)).argsort(axis=1)[
        :, : math.isqrt(n_features)
    ]


def _count_classes(
    forest: dict[int, _Tree], n_bins: int, seed: int, blocks: Iterable[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's bootstrap counts for one partition, by candidate feature, open node, class and bin."""
    blocks = list(blocks)
    for tree_id, tree in forest.items() if blocks else ():
        candidate_features = _sample_candidate_features(
            tree_id, tree, len(blocks[0].bins), seed
        )
        n_open, n_candidates = candidate_features.shape
        # Rows in finalized leaves are counted in an extra slot that is discarded below.
        slots = np.full(len(tree.value), n_open)
        slots[tree.open_nodes] = np.arange(n_open)
        node_features = np.ascontiguousarray(
            candidate_features.take(slots, axis=0, mode="clip").T
        )
        node_offsets = slots * 2 * n_bins
        counts = np.zeros((n_candidates, (n_open + 1) * 2 * n_bins))
        salt, multiplier = np.random.default_rng([seed, tree_id]).integers(
            2**32, size=2, dtype=np.uint32
        )
        for bins, target, key in blocks:
            bootstrap_counts = take_unchecked(
                _POISSON_LOOKUP, ((key ^ salt) * (multiplier | 1)) >> 16
            )
            row_idx = np.flatnonzero(bootstrap_counts > 0)
            node = tree.nodes_of(bins, row_idx)
            sample_weights = take_unchecked(bootstrap_counts, row_idx).astype(float)
            cell_offsets = take_unchecked(node_offsets, node) + take_unchecked(
                target, row_idx
            ) * np.uint16(n_bins)
            for feature_offsets, histogram in zip(
                node_features * bins.shape[1], counts
            ):
                flat_idx = take_unchecked(feature_offsets, node)
                flat_idx += row_idx
                histogram += np.bincount(
                    np.add(cell_offsets, take_unchecked(bins, flat_idx), out=flat_idx),
                    sample_weights,
                    len(histogram),
                )
        counts = counts.reshape(n_candidates, -1, 2, n_bins)[:, :n_open]
        yield tree_id, counts.astype(np.min_scalar_type(int(counts.max())))


def _split_by_gini(
    forest: dict[int, _Tree],
    n_features: int,
    class_weights: Sequence[float],
    settings: ModelSettings,
    counted: tuple[int, np.ndarray],
) -> tuple[int, _Tree]:
    """Grow one tree by one level. For a binary target, squared error is proportional to Gini impurity."""
    tree_id, counts = counted
    down_counts, up_counts = counts.transpose(2, 1, 0, 3).astype(float)
    histograms = np.stack(
        [
            down_counts + up_counts,
            down_counts * class_weights[0] + up_counts * class_weights[1],
            up_counts * class_weights[1],
        ]
    )
    candidate_features = _sample_candidate_features(
        tree_id, forest[tree_id], n_features, settings.seed
    )
    return tree_id, forest[tree_id].split(
        candidate_features, histograms, settings.min_leaf
    )


def fit_boosting(
    blocks: RDD[Block], cuts: np.ndarray, settings: ModelSettings
) -> Trees:
    """Fit gradient-boosted trees. A row's leaf values sum to its log odds of class 1.

    The first tree fits the labels encoded as -1 and 1. Each subsequent tree takes a gradient step on the log loss.
    """
    trees: list[_Tree] = []
    unscored_rdd = blocks.map(
        lambda block: _ScoredBlock(
            block.bins, block.target, np.zeros(len(block.target))
        )
    )
    cached_rdds: list[RDD[_ScoredBlock]] = []
    try:
        for tree_id in range(settings.boosting_trees):
            if tree_id % _TREES_PER_LINEAGE == 0:
                cached_rdds.append(
                    unscored_rdd.map(partial(_advanced, trees[:])).persist(_CACHE_LEVEL)
                )
            elif tree_id % _TREES_PER_CACHE == 0:
                update_margins = partial(_advanced, trees[-_TREES_PER_CACHE:])
                cached_rdds.append(
                    cached_rdds[-1].map(update_margins).persist(_CACHE_LEVEL)
                )
            pending = trees[tree_id - tree_id % _TREES_PER_CACHE :]
            tree = _fit_residuals(
                cached_rdds[-1], pending, tree_id == 0, cuts, settings
            )
            trees.append(tree.scaled(settings.learning_rate if tree_id else 1.0))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for scored_rdd in cached_rdds:
            scored_rdd.unpersist()
    return Trees.join([tree.scaled(2).over_values(cuts) for tree in trees])


def _advanced(trees: Sequence[_Tree], block: _ScoredBlock) -> _ScoredBlock:
    """Return the block with the predictions of `trees` added to its margins."""
    return block._replace(
        margin=sum(
            (take_unchecked(tree.value, tree.nodes_of(block.bins)) for tree in trees),
            block.margin,
        )
    )


def _fit_residuals(
    scored_rdd: RDD[_ScoredBlock],
    pending: Sequence[_Tree],
    is_first: bool,
    cuts: np.ndarray,
    settings: ModelSettings,
) -> _Tree:
    """Fit the next boosted tree. Aggregate only the smaller sibling and derive the larger by histogram subtraction."""

    def aggregate_histograms(tree: _Tree, nodes: list[int]) -> dict[int, np.ndarray]:
        sum_partition = partial(
            _sum_residuals, pending, tree, nodes, is_first, len(cuts), cuts.shape[1] + 1
        )
        return dict(zip(nodes, scored_rdd.mapPartitions(sum_partition).reduce(np.add)))

    tree = _Tree.root(0.0)
    histograms = aggregate_histograms(tree, [0])
    while True:
        counts, residual_sums = np.stack(
            [histograms[node] for node in tree.open_nodes], axis=1
        )
        all_features, parents = (
            np.tile(np.arange(len(cuts)), (len(counts), 1)),
            tree.open_nodes.tolist(),
        )
        tree = tree.split(
            all_features, np.stack([counts, counts, residual_sums]), settings.min_leaf
        )
        if tree.depth >= settings.boosting_depth or not len(tree.open_nodes):
            return tree
        splits = [
            (parent, *sorted((left, left + 1), key=tree.size.item))
            for parent, left in zip(parents, tree.left_child[parents].tolist())
            if left != parent
            and tree.size[left : left + 2].max() >= 2 * settings.min_leaf
        ]
        histograms |= aggregate_histograms(tree, [smaller for _, smaller, _ in splits])
        histograms |= {
            larger: histograms[parent] - histograms[smaller]
            for parent, smaller, larger in splits
        }


def _sum_residuals(
    pending: Sequence[_Tree],
    tree: _Tree,
    nodes: list[int],
    is_first: bool,
    n_features: int,
    n_bins: int,
    blocks: Iterable[_ScoredBlock],
) -> Iterator[np.ndarray]:
    """Yield one partition's row counts and residual sums for each of `nodes`, by feature and bin.

    Features are paired in 2D histograms, and each residual and count is packed into a complex number, so one addition
    updates both statistics for two features. The `pending` trees are evaluated only on the rows in `nodes`.
    """
    n_pairs = math.ceil(n_features / 2)
    pair_histograms = np.zeros((n_pairs, len(nodes) * n_bins**2), complex)
    index_dtype = np.min_scalar_type(pair_histograms.shape[1])
    node_offsets = (np.arange(len(nodes)) * n_bins**2).astype(index_dtype)
    for block in blocks:
        cell_offsets = 0
        if tree.depth:
            leaf_ids = tree.nodes_of(block.bins)
            rows_by_node = [np.flatnonzero(leaf_ids == node) for node in nodes]
            row_idx, cell_offsets = np.concatenate(rows_by_node), node_offsets.repeat(
                [len(rows) for rows in rows_by_node]
            )
            block = _ScoredBlock(
                *(take_unchecked(array, row_idx, axis=-1) for array in block)
            )
        bins, target, margin = _advanced(pending, block)
        sign = 2.0 * target - 1
        residual = sign if is_first else 4 * sign / (1 + np.exp(2 * sign * margin))
        packed_stats = np.rint(residual / _RESIDUAL_STEP) * _RESIDUAL_STEP + 1j
        for histogram, first_bins, second_bins in zip(
            pair_histograms, bins[:n_pairs], bins[-n_pairs:]
        ):
            cell_idx = (
                first_bins.astype(index_dtype) * n_bins + second_bins + cell_offsets
            )
            np.add.at(histogram, cell_idx.astype(int), packed_stats)
    pair_histograms = pair_histograms.reshape(n_pairs, -1, n_bins, n_bins).swapaxes(
        0, 1
    )
    sums = np.zeros((len(nodes), n_features, n_bins), complex)
    sums[:, :n_pairs], sums[:, -n_pairs:] = pair_histograms.sum(
        axis=3
    ), pair_histograms.sum(axis=2)
    yield np.stack([sums.imag, sums.real], axis=1)
