"""The NumPy kernel that fits one symbol's tree ensemble inside a Spark task.

MLlib distributes a single fit across the cluster and runs a Spark job per tree level, which suits one large
model but not thousands of small ones. Here Spark distributes the fits instead. Trees grow level by level from
histograms of binned features, for several symbols at a time: a batch of trees per forest, or one boosted tree each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np

from barflow.models.settings import ModelSettings

# Approximate number of (row, tree) pairs processed at once per model. Bounds a task's memory usage.
_ROW_BATCH_SIZE = 20_000

# Number of forests trained together. With more, their samples would not fit in the CPU cache.
_FOREST_BATCH_SIZE = 4

# Values below this are treated as rounding noise.
_EPSILON = 1e-12

# Relative tolerance within which gains count as tied.
_TIE_TOLERANCE = 1e-9

# Conservative bound on the relative error of a few float32 operations.
_FLOAT32_TOLERANCE = 1e-5


class Trees(NamedTuple):
    """A tree ensemble stored as flat arrays indexed by node.

    A row goes to ``left_child``, or to ``left_child + 1`` if its ``split_feature`` exceeds ``threshold``. A
    leaf has an infinite threshold and is its own child, so every row can take the same number of steps.
    """

    roots: np.ndarray
    split_feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    node_value: np.ndarray
    gain: np.ndarray

    @staticmethod
    def join(ensembles: list[Trees]) -> Trees:
        offsets = np.cumsum([0, *(len(trees.gain) for trees in ensembles)])
        shifted = (
            trees._replace(
                roots=trees.roots + offset, left_child=trees.left_child + offset
            )
            for trees, offset in zip(ensembles, offsets)
        )
        return Trees(*map(np.concatenate, zip(*shifted)))

    def only(self, node_mask: np.ndarray) -> Trees:
        """Return the trees whose nodes are selected by `node_mask`, with the nodes reindexed."""
        new_index = node_mask.cumsum() - 1
        nodes = node_mask.nonzero()[0]
        selected = Trees(
            new_index[self.roots[node_mask[self.roots]]],
            *(values[nodes] for values in self[1:]),
        )
        return selected._replace(left_child=new_index[selected.left_child])

    def leaf_values(self, x: np.ndarray, depth: int) -> np.ndarray:
        """Return each tree's leaf value for each row of `x`, with shape (n_trees, n_rows)."""
        values = x.ravel()
        row_offset = np.arange(len(x)) * x.shape[1]
        batches = []
        for roots in np.array_split(
            self.roots, len(x) * len(self.roots) // _ROW_BATCH_SIZE + 1
        ):
            nodes = np.repeat(roots[:, None], len(x), axis=1)
            for _ in range(depth):
                goes_right = take_unchecked(
                    values, take_unchecked(self.split_feature, nodes) + row_offset
                ) > take_unchecked(self.threshold, nodes)
                nodes = take_unchecked(self.left_child, nodes) + goes_right
            batches.append(take_unchecked(self.node_value, nodes))
        return np.concatenate(batches)

    def leaf_sums(self, x: np.ndarray, depth: int) -> np.ndarray:
        """Sum the leaf values over all trees for each row of `x`."""
        batches = np.array_split(x, len(x) // _ROW_BATCH_SIZE + 1)
        return np.concatenate(
            [self.leaf_values(batch, depth).sum(axis=0) for batch in batches]
        )

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's share of the impurity reduction, or all zeros if there are no splits."""
        gains = np.bincount(self.split_feature, self.gain, n_features)
        return gains / (gains.sum() or 1.0)


def take_unchecked(
    values: np.ndarray,
    indices: np.ndarray,
    axis: int | None = None,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Take values at indices known to be in range. Skipping the bounds check is over twice as fast."""
    return values.take(indices, axis, out, mode="wrap")


@contextmanager
def _small_numpy_buffers() -> Iterator[None]:
    """Shrink the ufunc buffer so NumPy does not copy a broadcast column into it once per element."""
    previous_size = np.setbufsize(256)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-margin))


def fit_forest(
    x: np.ndarray, y: np.ndarray, class_weight: np.ndarray, settings: ModelSettings
) -> Trees:
    """Fit a random forest on bootstrap samples. Its leaf values sum to the probability of class 1.

    Each node considers a random subset of sqrt(n_features) features. `class_weight` holds the weight of each
    row's class.
    """
    return fit_forest_batch([x], [y], [class_weight], settings)[0]


def fit_forest_batch(
    xs: Sequence[np.ndarray],
    ys: Sequence[np.ndarray],
    class_weights: Sequence[np.ndarray],
    settings: ModelSettings,
) -> list[Trees]:
    """Fit one forest per training set, as in `fit_forest`. NumPy calls are batched, but each set has its own RNG."""
    # Batch training sets of similar size, since they need about the same number of iterations.
    size_order = sorted(range(len(xs)), key=lambda i: len(xs[i]))
    forests = {}
    for start in range(0, len(xs), _FOREST_BATCH_SIZE):
        batch_indices = size_order[start : start + _FOREST_BATCH_SIZE]
        binned = [_BinnedFeatures.of(xs[i], settings.max_bins) for i in batch_indices]
        classes = _ClassEncoding.of(
            [ys[i] for i in batch_indices], [class_weights[i] for i in batch_indices]
        )
        with _small_numpy_buffers():
            forests.update(zip(batch_indices, _grow_forests(binned, classes, settings)))
    return [forests[i] for i in range(len(xs))]


def fit_boosting(
    x: np.ndarray, y: np.ndarray, settings: ModelSettings
) -> tuple[Trees, float]:
    """Fit gradient-boosted trees (Friedman, 2001). Leaf values plus the returned bias give the log odds of class 1."""
    return fit_boosting_batch([x], [y], settings)[0]


def fit_boosting_batch(
    xs: Sequence[np.ndarray], ys: Sequence[np.ndarray], settings: ModelSettings
) -> list[tuple[Trees, float]]:
    """Fit one model per training set, as in `fit_boosting`. NumPy calls are batched, but models are independent."""
    datasets = _TrainingSets.of([_BinnedFeatures.of(x, settings.max_bins) for x in xs])
    biases = [math.log(y.mean() / (1 - y.mean())) for y in ys]
    margin = np.take(biases, datasets.owner)
    y = np.concatenate(ys)
    stages, owners = [], []
    for _ in range(settings.boosting_trees):
        p = sigmoid(margin)
        with _small_numpy_buffers():
            trees, leaf_ids, owner = _grow_residual_trees(datasets, y - p, settings)
        stages.append(
            _with_leaf_values(
                trees, leaf_ids, settings.learning_rate * (y - p), p * (1 - p)
            )
        )
        owners.append(owner)
        margin += take_unchecked(stages[-1].node_value, leaf_ids)
    all_trees, owner = Trees.join(stages), np.concatenate(owners)
    return [(all_trees.only(owner == i), bias) for i, bias in enumerate(biases)]


class _BinnedFeatures(NamedTuple):
    """Quantile bin indices by row and feature, and each feature's upper bin edges (excluding the last bin)."""

    bins: np.ndarray
    cuts: np.ndarray

    @staticmethod
    def of(x: np.ndarray, n_bins: int) -> _BinnedFeatures:
        cuts = np.sort(
            np.quantile(x, np.arange(1, n_bins) / n_bins, axis=0, method="midpoint").T,
            axis=1,
        )
        bins = np.stack(
            [np.searchsorted(edges, column) for edges, column in zip(cuts, x.T)], axis=1
        )
        return _BinnedFeatures(bins.astype(np.min_scalar_type(n_bins)), cuts)


class _TrainingSets(NamedTuple):
    """Concatenated binned training sets, with each row's set index (``owner``) and histogram indices (``cells``)."""

    bins: np.ndarray
    cuts: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray
    cells: np.ndarray

    @staticmethod
    def of(datasets: Sequence[_BinnedFeatures]) -> _TrainingSets:
        cuts = np.stack([ds.cuts for ds in datasets])
        sizes = np.array([len(ds.bins) for ds in datasets])
        n_features = cuts.shape[1]
        n_bins = cuts.shape[2] + 1
        # Skip features whose bins duplicate an earlier feature's: they are never selected and only create ties.
        duplicates = [
            np.triu((ds.bins[:, :, None] == ds.bins[:, None, :]).all(axis=0), 1).any(
                axis=0
            )
            for ds in datasets
        ]
        cells = (
            np.concatenate([ds.bins * ~skip for ds, skip in zip(datasets, duplicates)])
            + np.arange(n_features) * n_bins
        )
        bins = np.concatenate([ds.bins for ds in datasets])
        owner = np.arange(len(datasets)).repeat(sizes)
        return _TrainingSets(
            bins,
            cuts,
            sizes,
            owner,
            cells.astype(np.min_scalar_type(n_features * n_bins)),
        )


class _BootstrapSamples(NamedTuple):
    """Concatenated bootstrap samples: the distinct row count per sample, the row indices, and their draw counts."""

    sizes: np.ndarray
    row: np.ndarray
    times_drawn: np.ndarray

    @staticmethod
    def drawn(
        rng: np.random.Generator, n_trees: int, first_row: int, n_rows: int
    ) -> _BootstrapSamples:
        offsets = np.arange(n_trees + 1) * n_rows
        draws = rng.integers(n_rows, size=(n_trees, n_rows)) + offsets[:-1, None]
        times_drawn = np.bincount(draws.ravel(), minlength=draws.size)
        indices = (times_drawn > 0).nonzero()[0]
        sizes = np.diff(indices.searchsorted(offsets))
        return _BootstrapSamples(
            sizes,
            indices - (offsets[:-1] - first_row).repeat(sizes),
            take_unchecked(times_drawn, indices),
        )


class _ClassEncoding(NamedTuple):
    """Class weights per training set, and the bit-packed encoding that forests use to count the concatenated rows.

    A tally is an integer with three fields of ``bits`` bits each: the distinct row count, the class 0 draw count and
    the class 1 draw count. One histogram thus holds all three. Each draw of a row adds its ``one_draw`` value.
    """

    weights: np.ndarray
    bits: int
    one_draw: np.ndarray

    @staticmethod
    def of(
        ys: Sequence[np.ndarray], class_weights: Sequence[np.ndarray]
    ) -> _ClassEncoding:
        n_rows, y = max(map(len, ys)), np.concatenate(ys)
        bits = n_rows.bit_length()
        if 3 * bits > 63:
            raise ValueError(
                f"{n_rows} rows are too many for one task; fit a pooled forest"
            )
        datasets = list(zip(ys, class_weights))
        weights = np.array(
            [
                [weight[labels == label].max(initial=0) for labels, weight in datasets]
                for label in (0, 1)
            ],
            float,
        )
        # Summing float64 is faster, but only exact up to 53 bits.
        return _ClassEncoding(
            weights,
            bits,
            np.where(y, 1 << 2 * bits, 1 << bits).astype(
                float if 3 * bits <= 53 else int
            ),
        )

    def fields(self, tally: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tally = tally.astype(int, copy=False)
        mask = (1 << self.bits) - 1
        draws = tally >> self.bits
        negatives = draws.astype(np.int32) & mask
        draws >>= self.bits
        return (
            tally.astype(np.int32) & mask,
            negatives.astype(float),
            draws.astype(float),
        )

    def weighed(
        self, tally: np.ndarray, owner: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class 1 weight and total weight of each tally, given its training set index in `owner`."""
        (_, negatives, positives), (neg_weight, pos_weight) = self.fields(
            tally
        ), take_unchecked(self.weights, owner, axis=1)
        return positives * pos_weight, negatives * neg_weight + positives * pos_weight


def _with_leaf_values(
    trees: Trees, leaf_ids: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> Trees:
    """Set each leaf's value to sum(numerator) / sum(denominator) over its samples."""
    num_sum, denom_sum = (
        np.bincount(leaf_ids, values, len(trees.gain))
        for values in (numerator, denominator)
    )
    return trees._replace(
        node_value=np.divide(
            num_sum, denom_sum, out=np.zeros_like(num_sum), where=denom_sum > 0
        )
    )


class _NodeBuffer:
    """Preallocated node arrays for trees under construction. Every node starts as a leaf."""

    def __init__(self, n_trees: int, n_samples: int, settings: ModelSettings):
        self.n_trees = self.count = n_trees
        capacity = n_trees + 2 * (n_samples // settings.min_leaf)
        self.feature = np.zeros(capacity, int)
        self.last_left_bin = np.full(
            capacity, settings.max_bins, np.min_scalar_type(settings.max_bins)
        )
        self.threshold = np.full(capacity, np.inf)
        self.left_child = np.arange(capacity)
        self.gain = np.zeros(capacity)

    def split(
        self,
        parents: np.ndarray,
        feature: np.ndarray,
        split_bin: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
    ) -> None:
        """Split each node in `parents` into two children."""
        self.feature[parents], self.last_left_bin[parents] = feature, split_bin
        self.threshold[parents], self.gain[parents] = threshold, gain
        self.left_child[parents] = np.arange(
            self.count, self.count + 2 * len(parents), 2
        )
        self.count += 2 * len(parents)

    def step(
        self, node: np.ndarray, bins: np.ndarray, row_offset: np.ndarray
    ) -> np.ndarray:
        """Route samples one level down from `node`, given their row offsets in the flattened `bins`."""
        goes_right = take_unchecked(
            bins, take_unchecked(self.feature, node) + row_offset
        ) > take_unchecked(self.last_left_bin, node)
        return take_unchecked(self.left_child, node) + goes_right.astype(int)

    def trees(self) -> Trees:
        """Return the trees built so far, without leaf values."""
        node_arrays = (
            self.feature,
            self.threshold,
            self.left_child,
            np.zeros(self.count),
            self.gain,
        )
        return Trees(
            np.arange(self.n_trees), *(values[: self.count] for values in node_arrays)
        )


def _grow_forests(
    datasets: Sequence[_BinnedFeatures],
    classes: _ClassEncoding,
    settings: ModelSettings,
) -> list[Trees]:
    """Grow one forest per training set, adding a batch of trees to each per iteration."""
    rngs = [np.random.default_rng(settings.seed) for _ in datasets]
    bins_by_feature = np.ascontiguousarray(
        np.concatenate([ds.bins for ds in datasets]).T
    )
    cuts = np.stack([ds.cuts for ds in datasets])
    n_rows = np.array([len(ds.bins) for ds in datasets])
    batches = []
    owners = []
    n_remaining = np.full(len(datasets), settings.forest_trees)
    while n_remaining.any():
        n_trees = np.minimum(np.maximum(_ROW_BATCH_SIZE // n_rows, 1), n_remaining)
        samples = map(
            _BootstrapSamples.drawn, rngs, n_trees, n_rows.cumsum() - n_rows, n_rows
        )
        all_samples = _BootstrapSamples(*map(np.concatenate, zip(*samples)))
        tree_owner = np.arange(len(datasets)).repeat(n_trees)
        trees, owner = _grow_bootstrap_trees(
            bins_by_feature, cuts, classes, all_samples, tree_owner, rngs, settings
        )
        batches.append(trees)
        owners.append(owner)
        n_remaining -= n_trees
    forests, owner = Trees.join(batches), np.concatenate(owners)
    return [forests.only(owner == i) for i in range(len(datasets))]


def _sample_candidate_features(
    rngs: Sequence[np.random.Generator], owners: np.ndarray, n_features: int
) -> np.ndarray:
    """Sample each node's candidate features with its training set's RNG. Results are ordered by training set."""
    sort_keys = [
        rng.random((n_nodes, n_features))
        for rng, n_nodes in zip(rngs, np.bincount(owners))
    ]
    return np.concatenate(sort_keys).argsort(axis=1)[:, : math.isqrt(n_features)]


def _grow_bootstrap_trees(
    bins_by_feature: np.ndarray,
    cuts: np.ndarray,
    classes: _ClassEncoding,
    samples: _BootstrapSamples,
    owner: np.ndarray,
    rngs: Sequence[np.random.Generator],
    settings: ModelSettings,
) -> tuple[Trees, np.ndarray]:
    """Grow one tree per bootstrap sample, and return the trees and each node's training set index.

    `owner` holds each bootstrap sample's training set index. Only rows in open (still splittable) nodes are
    retained, grouped by node: `sizes` holds the row count for each of `open_nodes`.
    """
    (sizes, row, times_drawn), n_trees = samples, len(owner)
    open_nodes = np.arange(n_trees)
    tally = times_drawn * take_unchecked(classes.one_draw, row) + 1

    def gather_bins(features: np.ndarray) -> np.ndarray:
        indices = (features * bins_by_feature.shape[1]).repeat(sizes)
        indices += row
        return take_unchecked(bins_by_feature, indices)

    nodes = _NodeBuffer(n_trees, len(row), settings)
    totals = np.zeros(len(nodes.gain), int)
    totals[:n_trees] = np.add.reduceat(tally, sizes.cumsum() - sizes)
    is_open = sizes >= 2 * settings.min_leaf
    active_idx = is_open.repeat(sizes).nonzero()[0]
    for _ in range(settings.forest_depth):
        if not len(active_idx):
            break
        open_nodes, sizes, row, tally = (
            open_nodes[is_open],
            sizes[is_open],
            take_unchecked(row, active_idx),
            take_unchecked(tally, active_idx),
        )
        node_order = open_nodes.argsort()
        owners = owner[open_nodes]
        candidates = _sample_candidate_features(rngs, owners, len(bins_by_feature))[
            node_order.argsort()
        ]
        best, gain, left_tally = _class_splits(
            [gather_bins(features) for features in candidates.T],
            sizes,
            owners,
            tally,
            classes,
            settings,
        )

        splits = node_order[gain[node_order] > _EPSILON]
        first_child = nodes.count
        parents, (column, split_bin) = open_nodes[splits], np.divmod(
            best[splits], settings.max_bins
        )
        feature = candidates[splits, column]
        nodes.split(
            parents,
            feature,
            split_bin,
            cuts[owners[splits], feature, split_bin],
            gain[splits],
        )
        owner = np.concatenate([owner, owners[splits].repeat(2)])
        totals[first_child : nodes.count : 2] = left_tally[splits]
        totals[first_child + 1 : nodes.count : 2] = totals[parents] - left_tally[splits]

        goes_right = gather_bins(nodes.feature[open_nodes]) > nodes.last_left_bin[
            open_nodes
        ].repeat(sizes)
        children = nodes.left_child[open_nodes] + np.outer((0, 1), gain > _EPSILON)
        child_sizes = totals[children] & (1 << classes.bits) - 1
        is_open = (child_sizes >= 2 * settings.min_leaf) & (gain > _EPSILON)
        sides = zip((~goes_right, goes_right), is_open)
        active_idx = np.concatenate(
            [
                (side_mask & can_split.repeat(sizes)).nonzero()[0]
                for side_mask, can_split in sides
            ]
        )
        open_nodes, sizes = children, child_sizes
    pos_weight, weight = classes.weighed(totals[: nodes.count], owner)
    value = np.divide(
        pos_weight / settings.forest_trees,
        weight,
        out=np.zeros_like(pos_weight),
        where=weight > 0,
    )
    return nodes.trees()._replace(node_value=value), owner


def _class_splits(
    columns: Sequence[np.ndarray],
    sizes: np.ndarray,
    owners: np.ndarray,
    tally: np.ndarray,
    classes: _ClassEncoding,
    settings: ModelSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split as a flat (column, bin) index, with its gain and the left child's tally."""
    nodes = np.arange(len(sizes))
    n_bins = settings.max_bins
    weights = take_unchecked(classes.weights, owners, axis=1)
    cell_offset = (
        (nodes * n_bins).astype(np.min_scalar_type(len(nodes) * n_bins)).repeat(sizes)
    )
    left_tally = np.empty((len(nodes), len(columns), n_bins), tally.dtype)
    for i, column in enumerate(columns):
        cells = column.astype(cell_offset.dtype) + cell_offset
        left_tally[:, i] = _histogram(cells, tally, len(nodes) * n_bins).reshape(
            -1, n_bins
        )
    left_tally = _cumulative_sums(left_tally, n_bins).reshape(len(nodes), -1)
    count, negatives, positives = classes.fields(left_tally)
    gains = positives * negatives[:, -1:]
    gains -= negatives * positives[:, -1:]
    gains *= gains
    max_count = (sizes[:, None] - settings.min_leaf).astype(count.dtype)
    gains *= (count >= settings.min_leaf) & (count <= max_count)
    left_weight = np.multiply(negatives, weights[0, :, None], out=negatives)
    left_weight += np.multiply(positives, weights[1, :, None], out=positives)
    weight_product = np.subtract(left_weight[:, -1:], left_weight, out=positives)
    weight_product *= left_weight
    weight_product += _EPSILON
    gains /= weight_product

    best = gains.argmax(axis=1)
    best_gain = gains[nodes, best]
    near_best = (gains > best_gain[:, None] * (1 - _TIE_TOLERANCE)).ravel().nonzero()[0]
    node, split = np.divmod(near_best, left_tally.shape[1])
    is_tied = np.zeros(len(nodes), bool)
    is_tied[
        node[
            (split // n_bins != best[node] // n_bins)
            | (take_unchecked(left_tally, near_best) != left_tally[node, best[node]])
        ]
    ] = True
    if is_tied.any():
        # Tallies cannot distinguish these splits, so break the tie by summing the individual sample weights.
        tied_rows = is_tied.repeat(sizes).nonzero()[0]
        node = np.arange(is_tied.sum()).repeat(sizes[is_tied])
        tied_bins = np.stack(
            [take_unchecked(column, tied_rows) for column in columns], axis=1
        )
        sample_weights = classes.weighed(
            take_unchecked(tally, tied_rows), owners[is_tied][node]
        )
        best[is_tied] = _best_splits_from_bins(
            tied_bins, node, *sample_weights, settings
        )
    return (
        best,
        best_gain * weights.prod(axis=0) ** 2 / left_weight[:, -1],
        left_tally[nodes, best],
    )


def _histogram(cells: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    if weights.dtype == float:
        return np.bincount(cells, weights, size)
    sums = np.zeros(size, weights.dtype)
    np.add.at(sums, cells, weights)
    return sums


def _cumulative_sums(histograms: np.ndarray, n_bins: int) -> np.ndarray:
    """Return cumulative sums per row of `n_bins` integer values. For float64, matmul is as exact and much faster."""
    rows = histograms.reshape(-1, n_bins)
    bins = np.arange(n_bins)
    return (
        (rows @ (bins[:, None] <= bins).astype(float)).astype(int)
        if rows.dtype == float
        else rows.cumsum(axis=1)
    )


def _grow_residual_trees(
    datasets: _TrainingSets, residual: np.ndarray, settings: ModelSettings
) -> tuple[Trees, np.ndarray, np.ndarray]:
    """Grow one tree per training set, without leaf values. Also return each row's leaf and each node's set index.

    Each row is packed into one integer: a count of 1 in the low `count_bits` bits and its quantized residual above.
    One histogram thus holds counts and sums, and the larger sibling's is exactly the parent's minus the smaller's.
    """
    (n_rows, n_features), n_bins, n_datasets = (
        datasets.bins.shape,
        settings.max_bins,
        len(datasets.sizes),
    )
    count_bits = np.frexp(datasets.sizes)[1].astype(int)
    count_mask = (1 << count_bits) - 1
    unit = 2.0 ** (52 - count_bits)
    step = (count_mask + 1.0).repeat(datasets.sizes)
    packed = np.rint(residual * unit.repeat(datasets.sizes) / step) * step + 1

    nodes, node, row_offset = (
        _NodeBuffer(n_datasets, n_rows, settings),
        datasets.owner,
        np.arange(0, datasets.bins.size, n_features),
    )
    owner = open_nodes = np.arange(n_datasets)
    width = n_features * n_bins
    spans = [
        slice(end - size, end)
        for size, end in zip(datasets.sizes, datasets.sizes.cumsum())
    ]
    root_hists = [
        np.bincount(
            datasets.cells[span].ravel(), packed[span].repeat(n_features), width
        )
        for span in spans
    ]
    sums = _cumulative_sums(np.concatenate(root_hists), n_bins).reshape(-1, width)

    def build_histograms(node_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        size = len(node_ids) * width
        node_offsets = np.full(nodes.count, size, np.min_scalar_type(size))
        node_offsets[node_ids] = np.arange(0, size, width)
        cell_offset = take_unchecked(node_offsets, node)
        rows = (cell_offset < size).nonzero()[0]
        cells = (
            take_unchecked(datasets.cells, rows, axis=0)
            .ravel()
            .astype(cell_offset.dtype, copy=False)
        )
        cells += take_unchecked(cell_offset, rows).repeat(n_features)
        return np.bincount(
            cells, take_unchecked(weights, rows).repeat(n_features), size
        )

    for levels_left in reversed(range(settings.boosting_depth)):
        owners = owner[open_nodes]
        best, gain, ambiguous = _likely_splits(
            sums, unit[owners], count_mask[owners] + 1, settings
        )
        if len(ambiguous):
            total = build_histograms(open_nodes[ambiguous], residual)
            count = (
                (sums[ambiguous] & count_mask[owners[ambiguous], None])
                .astype(float)
                .reshape(-1, n_features, n_bins)
            )
            best[ambiguous], gain[ambiguous] = _best_splits_from_sums(
                count, count, total.reshape(count.shape).cumsum(axis=2), settings
            )

        splits = (gain > _EPSILON).nonzero()[0]
        first_child = nodes.count
        best, owners = best[splits], owners[splits]
        feature, split_bin = np.divmod(best, n_bins)
        nodes.split(
            open_nodes[splits],
            feature,
            split_bin,
            datasets.cuts[owners, feature, split_bin],
            gain[splits],
        )
        node, owner = nodes.step(node, datasets.bins, row_offset), np.concatenate(
            [owner, owners.repeat(2)]
        )

        n_left = sums[splits, best] & count_mask[owners]
        n_right = (sums[splits, -1] & count_mask[owners]) - n_left
        expandable = (np.maximum(n_left, n_right) >= 2 * settings.min_leaf).nonzero()[0]
        if not levels_left or not len(expandable):
            break
        left = first_child + 2 * expandable
        right_is_smaller = (n_right < n_left)[expandable]
        smaller = left + right_is_smaller
        larger = left + ~right_is_smaller
        small_sums = _cumulative_sums(
            build_histograms(smaller, packed), n_bins
        ).reshape(-1, width)
        both_open = (
            np.minimum(n_left, n_right)[expandable] >= 2 * settings.min_leaf
        ).nonzero()[0]
        open_nodes = np.concatenate([larger, smaller[both_open]])
        parent_sums = sums
        sums = np.empty((len(open_nodes), width), int)
        large_sums = take_unchecked(
            parent_sums, splits[expandable], axis=0, out=sums[: len(larger)]
        )
        large_sums -= small_sums
        take_unchecked(small_sums, both_open, axis=0, out=sums[len(larger) :])
    return nodes.trees(), node, owner


def _contenders(sums: np.ndarray, step: np.ndarray, min_leaf: int) -> np.ndarray:
    """Return flat indices into `sums` of all splits that could be best or nearly tied. Every node has at least one.

    Single precision is enough to prune the other splits, and is much faster than ranking them.
    """
    size = sums[:, -1:] & step[:, None] - 1
    total = sums[:, -1:]
    count = sums.astype(np.int32)
    count &= (step[:, None] - 1).astype(np.int32)
    count = count.astype(np.float32)
    gains = sums.astype(np.float32)
    gains -= count * (total / size).astype(np.float32)
    gains *= gains
    count *= size.astype(np.float32) - count
    # n_left * n_right increases with the smaller child's size, so one comparison checks min_leaf for both.
    is_valid = count > ((min_leaf - 0.5) * (size - min_leaf + 0.5)).astype(np.float32)
    gains *= is_valid.astype(np.float32)
    count += _EPSILON
    gains /= count
    sqrt_best_gain = np.sqrt(gains[np.arange(len(sums)), gains.argmax(axis=1), None])
    lower_bound = (
        sqrt_best_gain
        - _FLOAT32_TOLERANCE * (sqrt_best_gain + np.abs(total) / np.sqrt(size))
        - 2 * step[:, None]
    )
    return (
        (gains >= np.square(np.maximum(lower_bound, 0), dtype=np.float32))
        .ravel()
        .nonzero()[0]
    )


def _likely_splits(
    sums: np.ndarray, unit: np.ndarray, step: np.ndarray, settings: ModelSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each node's best split and gain from targets scaled by `unit` and quantized to `step`.

    Also return the nodes where quantization error could have changed the choice.
    """
    candidates = _contenders(sums, step, settings.min_leaf)
    size = sums[:, -1] & step - 1
    (node, split), left_sum = np.divmod(candidates, sums.shape[1]), take_unchecked(
        sums, candidates
    )
    count = left_sum & step[node] - 1
    gains = np.square(count * (sums[:, -1] / size)[node] - left_sum)
    for child_size in (count, size[node] - count):
        gains *= (child_size >= settings.min_leaf) / np.maximum(child_size, 1)

    best_idx = np.lexsort((-gains, node))[node.searchsorted(np.arange(len(sums)))]
    best = split[best_idx]
    best_gain = gains[best_idx]
    error_bound = 2 * step
    is_near_best = (
        gains >= np.square(np.maximum(np.sqrt(best_gain) - error_bound, 0))[node]
    )
    # Splits at empty bins just after the best split partition the rows identically, so they do not count as ties.
    same_feature = split // settings.max_bins == best[node] // settings.max_bins
    is_tied = np.zeros(len(sums), bool)
    is_tied[node[is_near_best & (~same_feature | (count != count[best_idx][node]))]] = (
        True
    )
    noise_margin = np.sqrt(best_gain) - np.sqrt(_EPSILON / size) * unit
    is_ambiguous = (
        (size >= 2 * settings.min_leaf)
        & (noise_margin > -error_bound)
        & (is_tied | (noise_margin < error_bound))
    )
    return best, best_gain * size / unit**2, is_ambiguous.nonzero()[0]


def _best_splits_from_bins(
    bins: np.ndarray,
    node: np.ndarray,
    weighted_target: np.ndarray,
    weight: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    """Return the flat (column, bin) index of the split that most reduces each node's squared error.

    For a binary target, squared error is proportional to Gini impurity.
    """
    n_columns = bins.shape[1]
    shape = (node[-1] + 1, n_columns, settings.max_bins)
    cells = (
        (node[:, None] * n_columns + np.arange(n_columns)) * settings.max_bins + bins
    ).ravel()
    hist_weights = (None, weight.repeat(n_columns), weighted_target.repeat(n_columns))
    sums = (
        np.bincount(cells, w, math.prod(shape)).reshape(shape).cumsum(axis=2)
        for w in hist_weights
    )
    return _best_splits_from_sums(*sums, settings)[0]


def _best_splits_from_sums(
    count: np.ndarray, weight: np.ndarray, total: np.ndarray, settings: ModelSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split and its gain, given left-child sums indexed by (node, column, bin)."""
    node_count, node_weight, node_total = (
        sums[:, :1, -1:] for sums in (count, weight, total)
    )
    is_valid = (count >= settings.min_leaf) & (count <= node_count - settings.min_leaf)
    deviation = (total - weight * (node_total / node_weight)) * is_valid
    gain = (
        deviation * deviation / (weight * (node_weight - weight) + _EPSILON)
    ).reshape(len(count), -1)
    best = gain.argmax(axis=1)
    return best, gain[np.arange(len(count)), best] * node_weight.ravel()
