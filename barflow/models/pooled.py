"""Pooled models trained across all symbols. Training sets can be arbitrarily large, so training is distributed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.columns import MODEL_FEATURES
from barflow.functions.trading import predicted_class
from barflow.models import pooled_trees
from barflow.models.pooled_trees import Block
from barflow.models.settings import DEFAULT_SETTINGS, ModelSettings
from barflow.models.trees import Trees, sigmoid
from barflow.operators.features import temporal_split
from barflow.scratch import cached, materialize_partitions, scope
from barflow.session import create_empty_df, run_concurrently

ALGORITHMS = ("rf", "gb")
EXAMPLE_COLUMNS = ("symbol", "bar_date", "target", *MODEL_FEATURES)

_SCORE_SCHEMA = (
    "symbol string, bar_date date, algo string, target int, prediction int, p_up double"
)

# Each task emits one histogram per tree node. Below the minimum row count, that overhead outweighs the computation.
_MIN_ROWS_PER_TASK = 30_000
_MAX_ROWS_PER_TASK = 5_000_000
_ROWS_PER_BLOCK = 50_000

# Maximum number of binning tasks per training task.
_PACKING_TASKS = 4

# Approximate sample size for computing bin edges. The trees are still trained on every row.
_ROWS_FOR_BOUNDS = 50_000


@dataclass(frozen=True)
class Model:
    """A random forest (``rf``) or gradient-boosted ensemble (``gb``) fitted on the model features."""

    algo: str
    depth: int
    trees: Trees

    def p_up(self, x: np.ndarray) -> np.ndarray:
        """Return the predicted probability of class 1 for each row of `x`."""
        raw_scores = self.trees.leaf_sums(x, self.depth)
        return sigmoid(raw_scores) if self.algo == "gb" else np.clip(raw_scores, 0, 1)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to Parquet as a single row, with the trees stored in array columns."""
        row = {"algo": self.algo, "depth": self.depth, **self.trees._asdict()}
        spark.createDataFrame(pa.Table.from_pylist([row])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model written by `save`."""
        row = spark.read.parquet(path).first()
        return cls(
            row["algo"],
            row["depth"],
            Trees(*(np.array(row[name]) for name in Trees._fields)),
        )


@dataclass(frozen=True)
class TrainingSet:
    """Quantile-binned training examples, with their bin edges (``cuts``) and balanced class weights."""

    blocks: RDD[Block]
    cuts: np.ndarray
    class_weights: tuple[float, float]
    size: int

    @classmethod
    def of(
        cls, examples: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
    ) -> TrainingSet | None:
        """Build a training set, or return None if a class is missing. Input partitioning does not affect the fit."""
        counts = class_counts(examples)
        if len(counts) < 2:
            return None
        n_rows = sum(counts.values())
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        keyed_df = examples.selectExpr(
            "xxhash64(symbol, bar_date) AS key", "target", *MODEL_FEATURES
        )
        sample = keyed_df.where(
            f"pmod(shiftright(key, 32), {math.ceil(n_rows / _ROWS_FOR_BOUNDS)}) = 0"
        ).toArrow()
        cuts = np.stack(
            [
                _quantile_cuts(column, settings.max_bins)
                for column in feature_matrix(sample).T
            ]
        )

        n_tasks = min(
            math.ceil(n_rows / _MIN_ROWS_PER_TASK),
            n_cores * math.ceil(n_rows / (n_cores * _MAX_ROWS_PER_TASK)),
        )
        # Coalesce first: cached examples may span hundreds of small partitions, each launching a Python task.
        coalesced_df = keyed_df.coalesce(_PACKING_TASKS * n_tasks)
        serialized_df = coalesced_df.mapInArrow(
            partial(_serialize_blocks, cuts), "bins binary, target binary, key binary"
        )
        blocks = materialize_partitions(
            serialized_df.repartition(n_tasks)
        ).mapPartitions(partial(_deserialize_blocks, cuts))
        # Quantize the weights to multiples of a power of two so that their floating-point sums are exact.
        down_weight, up_weight = (
            round(n_rows / (2 * counts[label]) * 2**16) / 2**16 for label in (0, 1)
        )
        return cls(blocks, cuts, (down_weight, up_weight), n_rows)

    def fit_forest(self, settings: ModelSettings) -> Model:
        """Fit a random forest with balanced class weights."""
        trees = pooled_trees.fit_forest(
            self.blocks, self.cuts, self.class_weights, settings
        )
        return Model("rf", settings.forest_depth, trees)

    def fit_boosting(self, settings: ModelSettings) -> Model:
        """Fit gradient-boosted trees without class weights."""
        return Model(
            "gb",
            settings.boosting_depth,
            pooled_trees.fit_boosting(self.blocks, self.cuts, settings),
        )


def class_counts(examples: DataFrame) -> dict[int, int]:
    """Return the row count for each target class present."""
    return dict(examples.groupBy("target").count().collect())


def feature_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the model features as an array of shape (n_rows, n_features)."""
    return np.stack([np.asarray(rows[name], float) for name in MODEL_FEATURES], axis=1)


def _quantile_cuts(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute equal-frequency bin edges at midpoints between adjacent values. Unused edges are set to infinity."""
    values, counts = np.unique(column, return_counts=True)
    cuts = (values[:-1] + values[1:]) / 2
    if len(cuts) >= n_bins:
        ranks = np.arange(1, n_bins)
        nearest_idx = np.searchsorted(
            (counts.cumsum() - counts / 2)[1:],
            ranks * len(column) / n_bins,
            side="right",
        )
        # When one value spans several bins, shift duplicate edges forward to the following values.
        distinct_idx = np.maximum.accumulate(nearest_idx - ranks) + ranks
        cuts = cuts[distinct_idx[distinct_idx < len(cuts)]]
    return np.pad(cuts, (0, n_bins - 1 - len(cuts)), constant_values=np.inf)


def _serialize_blocks(
    cuts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch of examples and serialize the resulting `Block` as one row of binary columns."""
    for batch in batches:
        bins = [
            np.searchsorted(edges, np.asarray(batch[name], float))
            for name, edges in zip(MODEL_FEATURES, cuts)
        ]
        arrays = (
            np.asarray(values).astype(dtype)
            for values, dtype in zip(
                (bins, batch["target"], batch["key"]), _block_dtypes(cuts)
            )
        )
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in zip(Block._fields, arrays)}
        )


def _deserialize_blocks(cuts: np.ndarray, rows: Iterable[Row]) -> Iterator[Block]:
    """Deserialize the output of `_serialize_blocks`, concatenating small blocks for efficient processing."""
    buffer: list[Block] = []
    for row in rows:
        bins, target, key = map(np.frombuffer, row, _block_dtypes(cuts))
        buffer.append(Block(bins.reshape(len(cuts), len(key)), target, key))
        if sum(len(block.key) for block in buffer) >= _ROWS_PER_BLOCK:
            yield Block(*map(np.hstack, zip(*buffer)))
            buffer = []
    if buffer:
        yield Block(*map(np.hstack, zip(*buffer)))


def _block_dtypes(cuts: np.ndarray) -> tuple[np.dtype, type, type]:
    return np.min_scalar_type(cuts.shape[1]), np.uint8, np.uint32


def split_examples(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feature table into training and test sets."""
    return _split_by_train_flag(_build_examples(features))


@contextmanager
def cached_examples(features: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the same split as `split_examples`, cached within the context. Spills to disk only if memory is full."""
    with cached(_build_examples(features)) as examples:
        yield _split_by_train_flag(examples)


def _build_examples(features: DataFrame) -> DataFrame:
    return temporal_split(features).selectExpr(*EXAMPLE_COLUMNS, "is_train")


def _split_by_train_flag(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return examples.where("is_train").drop("is_train"), examples.where(
        "NOT is_train"
    ).drop("is_train")


def fit_ensembles(
    train_df: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> dict[str, Model]:
    """Fit the forest and the boosted model, keyed by algorithm name. Return an empty dict if a class is missing."""
    with scope(train_df.sparkSession):
        training_set = TrainingSet.of(train_df, settings)
        if training_set is None:
            return {}
        fit_jobs = (
            partial(training_set.fit_forest, settings),
            partial(training_set.fit_boosting, settings),
        )
        return dict(zip(ALGORITHMS, run_concurrently(train_df.sparkSession, *fit_jobs)))


def score(examples: DataFrame, model: Model) -> DataFrame:
    """Score each row, replacing the feature columns with ``prediction`` and ``p_up``."""
    passthrough_cols = [name for name in examples.columns if name not in MODEL_FEATURES]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(passthrough_cols).append_column(
                "p_up", pa.array(model.p_up(feature_matrix(batch)))
            )

    scored_df = examples.mapInArrow(
        predict,
        StructType([examples.schema[name] for name in passthrough_cols]).add(
            "p_up", "double"
        ),
    )
    return scored_df.select(
        *passthrough_cols, predicted_class("p_up").alias("prediction"), "p_up"
    )


def score_both(examples: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Score the examples with every model, returning one row per example and algorithm."""
    scored_dfs = (
        score(examples, model).withColumn("algo", F.lit(algo))
        for algo, model in models.items()
    )
    return reduce(
        DataFrame.unionByName,
        scored_dfs,
        create_empty_df(examples.sparkSession, _SCORE_SCHEMA),
    )
