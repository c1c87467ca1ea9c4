"""Per-symbol classifiers: fit a random forest and a gradient boosting model, then score live rows with the best.

Each model is a row of array columns. It is stored as Parquet, joined to its symbol's features like any other
table, and evaluated in Spark SQL, so loading a model never executes untrusted code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.columns import MODEL_FEATURES
from barflow.functions.trading import predicted_class
from barflow.models import trees
from barflow.models.settings import DEFAULT_SETTINGS, ModelSettings
from barflow.operators.features import temporal_split, with_class_weights
from barflow.scratch import materialize
from barflow.sources import schemas

_CANDIDATE_SCHEMA = f"{schemas.SYMBOL_MODELS}, test_days array<int>, test_targets array<int>, test_p_up array<double>"

# Symbols are batched until they reach this many rows. NumPy call overhead dominates on smaller batches.
_ROWS_PER_FIT_BATCH = 36_000

# A model is hundreds of times larger than a live row, so live rows are broadcast up to this limit (about 70 MB).
MAX_BROADCAST_ROWS = 250_000


class _SymbolHistory(NamedTuple):
    """One symbol's rows, sorted by date. The first `n_train` rows are the training set."""

    symbol: str
    n_train: int
    x: np.ndarray
    target: np.ndarray
    class_weight: np.ndarray
    day: np.ndarray


def fit_candidates(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit both models for each symbol whose training set has both classes, and return them with their test scores."""
    return _fit_symbols(features, settings, keep=2)


def fit_best(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like `fit_candidates`, but keep each symbol's model with the best test accuracy. Ties go to the random forest."""
    return _fit_symbols(features, settings, keep=1)


def _fit_symbols(features: DataFrame, settings: ModelSettings, keep: int) -> DataFrame:
    """Fit both models for a symbol in a single task. A symbol has one row per day, which bounds its size."""
    schema = to_arrow_schema(StructType.fromDDL(_CANDIDATE_SCHEMA))

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[_SymbolHistory] = []
        for history in _iter_symbol_histories(batches):
            if len(np.unique(history.target[: history.n_train])) > 1:
                pending.append(history)
            if sum(len(h.x) for h in pending) >= _ROWS_PER_FIT_BATCH:
                yield _to_record_batch(
                    _fit_symbol_batch(pending, settings, keep), schema
                )
                pending = []
        if pending:
            yield _to_record_batch(_fit_symbol_batch(pending, settings, keep), schema)

    # The window functions have already partitioned the rows by symbol.
    sorted_features = with_class_weights(temporal_split(features)).sortWithinPartitions(
        "symbol", "bar_date"
    )
    fit_input = sorted_features.selectExpr(
        "symbol",
        "unix_date(bar_date) AS day",
        "is_train",
        "class_weight",
        "target",
        *MODEL_FEATURES,
    )
    return fit_input.mapInArrow(fit_partition, _CANDIDATE_SCHEMA)


def _iter_symbol_histories(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[_SymbolHistory]:
    """Yield one history per symbol from batches sorted by symbol. A symbol's rows may span multiple batches."""

    def iter_symbol_slices() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            symbols = batch["symbol"].to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                [0, *np.flatnonzero(symbols[1:] != symbols[:-1]) + 1, len(batch)]
            ):
                yield symbols[start], batch.slice(start, end - start)

    for symbol, group in groupby(iter_symbol_slices(), itemgetter(0)):
        table = pa.Table.from_batches([batch_slice for _, batch_slice in group])
        x = np.array([table[name].to_numpy() for name in MODEL_FEATURES], float).T
        other_columns = (
            table[name].to_numpy() for name in ("target", "class_weight", "day")
        )
        yield _SymbolHistory(
            symbol, table["is_train"].to_numpy().sum(), x, *other_columns
        )


def _fit_symbol_batch(
    histories: list[_SymbolHistory], settings: ModelSettings, keep: int
) -> list[dict]:
    """Fit both models and return the top `keep` per symbol by test accuracy."""
    xs = [h.x[: h.n_train] for h in histories]
    ys = [h.target[: h.n_train].astype(float) for h in histories]
    forests = trees.fit_forest_batch(
        xs, ys, [h.class_weight[: h.n_train] for h in histories], settings
    )
    models = []
    for history, forest, boosted in zip(
        histories, forests, trees.fit_boosting_batch(xs, ys, settings)
    ):
        candidates = [
            _evaluate_model(history, "rf", forest, 0.0, settings),
            _evaluate_model(history, "gb", *boosted, settings),
        ]
        accuracies = {
            f"{model['algo']}_accuracy": model["accuracy"] for model in candidates
        }
        models += [
            model | accuracies
            for model in sorted(candidates, key=lambda m: -m["accuracy"])[:keep]
        ]
    return models


def _to_record_batch(models: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Convert model rows directly to Arrow. Going through pandas would box every array element as a Python object."""

    def build_column(values: list, data_type: pa.DataType) -> pa.Array:
        if not pa.types.is_list(data_type):
            return pa.array(values, data_type)
        elements = pa.array(
            np.concatenate(values), data_type.value_type, from_pandas=True
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, values)], dtype=np.int32), elements, data_type
        )

    return pa.record_batch(
        [
            build_column([model[field.name] for model in models], field.type)
            for field in schema
        ],
        schema=schema,
    )


def _evaluate_model(
    history: _SymbolHistory,
    algo: str,
    ensemble: trees.Trees,
    bias: float,
    settings: ModelSettings,
) -> dict:
    """Evaluate a model on the symbol's test set and return its model row, including the test scores."""
    test_slice = slice(history.n_train, None)
    depth = settings.forest_depth if algo == "rf" else settings.boosting_depth
    leaf_sums = ensemble.leaf_sums(history.x[test_slice], depth)
    p_up = (
        np.minimum(leaf_sums, 1.0) if algo == "rf" else trees.sigmoid(bias + leaf_sums)
    )
    return {
        "symbol": history.symbol,
        "algo": algo,
        "accuracy": np.mean((p_up > 0.5) == history.target[test_slice]),
        "n_train": history.n_train,
        "n_test": len(p_up),
        "feature_names": list(MODEL_FEATURES),
        "importances": ensemble.importances(len(MODEL_FEATURES)),
        "depth": depth,
        "bias": bias,
        **{
            name: values
            for name, values in ensemble._asdict().items()
            if name != "gain"
        },
        "test_days": history.day[test_slice],
        "test_targets": history.target[test_slice],
        "test_p_up": p_up,
    }


def holdout_scores(candidates: DataFrame) -> DataFrame:
    """Return one row per test bar and algorithm, with its label and the model's prediction."""
    scores = candidates.selectExpr(
        "symbol", "algo", "inline(arrays_zip(test_days, test_targets, test_p_up))"
    )
    return scores.select(
        "symbol",
        F.date_from_unix_date("test_days").alias("bar_date"),
        "algo",
        F.col("test_targets").alias("target"),
        predicted_class("test_p_up").alias("prediction"),
        F.col("test_p_up").alias("p_up"),
    )


def top_features(models: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` features of each symbol's model by impurity-based importance."""
    features = models.selectExpr(
        "symbol",
        "algo",
        "inline(arrays_zip(feature_names, importances)) AS (feature, importance)",
    )
    rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("importance"), "feature")
    )
    ranked = features.withColumn("importance_rank", rank).where(
        f"importance_rank <= {top_n}"
    )
    return ranked.select("symbol", "importance_rank", "algo", "feature", "importance")


def score(live_features: DataFrame, models: DataFrame) -> DataFrame:
    """Score each symbol's live feature row with its own model.

    All live rows are returned; those that cannot be scored have null scores and an ``unscored_reason``. The rows are
    first materialized in a scratch table. The models are shuffled only if there are too many live rows to broadcast.
    """
    feature_cols = [name for name in MODEL_FEATURES if name in live_features.columns]
    live_rows = materialize(live_features.select("symbol", "bar_date", *feature_cols))
    join_input = (
        F.broadcast(live_rows) if live_rows.count() <= MAX_BROADCAST_ROWS else live_rows
    )
    joined = join_input.join(models, "symbol").selectExpr(
        "*",
        f"map({', '.join(f'{name!r}, double({name})' for name in feature_cols)}) AS live",
    )
    # Look up values by the model's feature names so that input column order does not matter.
    assembled = joined.selectExpr(
        "*",
        "transform(feature_names, name -> try_element_at(live, name)) AS x",
        """CASE WHEN algo IS NULL THEN 'no_model'
                WHEN exists(x, it -> it IS NULL) THEN 'feature_mismatch' END AS unscored_reason""",
    )
    next_node_sql = "left_child[node] + int(x[split_feature[node]] > threshold[node])"
    leaf_sql = f"aggregate(sequence(1, depth), root, (node, level) -> {next_node_sql})"
    leaf_sum_sql = (
        f"aggregate(roots, 0D, (total, root) -> total + node_value[{leaf_sql}])"
    )
    p_up_sql = f"IF(algo = 'gb', 1 / (1 + exp(-(bias + {leaf_sum_sql}))), least({leaf_sum_sql}, 1))"
    scored = assembled.selectExpr(
        "symbol",
        "bar_date",
        f"IF(unscored_reason IS NULL, {p_up_sql}, NULL) AS p_up",
        "unscored_reason",
    )
    without_model = live_rows.join(
        models.select("symbol"), "symbol", "left_anti"
    ).selectExpr(
        "symbol", "bar_date", "double(NULL) AS p_up", "'no_model' AS unscored_reason"
    )
    return scored.union(without_model).withColumn("prediction", predicted_class("p_up"))
