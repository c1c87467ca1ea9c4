"""Jobs that train models and save them."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import rules
from barflow.jobs import bars as bar_jobs
from barflow.jobs import download
from barflow.jobs import features as feature_jobs
from barflow.models import evaluation, per_symbol, pooled
from barflow.models.settings import DEFAULT_SETTINGS, ModelSettings
from barflow.operators.partitioning import repartition_by_keys
from barflow.scratch import materialize, scope
from barflow.session import run_concurrently
from barflow.sources import storage
from barflow.sources.inputs import read_input
from barflow.sources.services import MarketData, RetryPolicy
from barflow.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Run several short tasks per core to balance the load and reduce stragglers.
_FITTING_TASKS_PER_CORE = 4


class StageFailed(RuntimeError):
    """Raised when a retraining stage fails. Downstream stages are not run."""


def save_symbol_models(
    features_df: DataFrame,
    warehouse: Warehouse,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the models table with the best model per symbol and return the saved rows."""
    warehouse.models.replace(per_symbol.fit_best(features_df, settings))
    return warehouse.models.read()


def train_per_symbol(
    features_df: DataFrame,
    universe_df: DataFrame,
    warehouse: Warehouse,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save models as in `save_symbol_models`, then publish training reports.

    The reports cover each selected model's per-class scores and top features, and list the
    symbols in `universe_df` with insufficient history for training.
    """
    with scope(warehouse.spark):
        # The reports need the test scores, which are not saved with the models.
        best_models_df = materialize(per_symbol.fit_best(features_df, settings))
        warehouse.models.replace(best_models_df)
        models_df = warehouse.models.read()
        reports = {
            "class_scores": evaluation.class_report(
                per_symbol.holdout_scores(best_models_df)
            ),
            "top_features": per_symbol.top_features(models_df),
            "untrained_symbols": universe_df.select("symbol")
            .distinct()
            .join(models_df, "symbol", "left_anti"),
        }
        warehouse.publish_all("reports/training", reports)
    return models_df


def train_pooled(
    features_df: DataFrame,
    warehouse: Warehouse,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save pooled forest and boosted models, record the best per symbol, and return test scores.

    Models are written to a new release directory. The choices table points to it and is overwritten last, so the
    previous release stays active if the job fails partway or has no training data.
    """
    with pooled.cached_examples(features_df) as (train_df, test_df):
        models = pooled.fit_ensembles(train_df, settings)
        release = f"pooled_models/{uuid.uuid4().hex}"
        saves = (
            partial(m.save, warehouse.spark, warehouse.path(f"{release}/{algo}"))
            for algo, m in models.items()
        )
        scores, *_ = run_concurrently(
            warehouse.spark,
            lambda: materialize(pooled.score_both(test_df, models)),
            *saves,
        )
    choices = evaluation.compare_algorithms(scores)
    if models:
        warehouse.pooled_choices.replace(choices.withColumn("release", F.lit(release)))
    return scores.join(choices, "symbol").selectExpr(
        *scores.columns, "algo = best_algo AS chosen"
    )


def retrain(
    files_df: DataFrame,
    warehouse: Warehouse,
    label: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert bars, rebuild features and retrain all models, stopping at the first failure.

    Each stage reads the previous stage's output. Existing models stay in place until the final stage replaces
    them all at once. Rerunning with the same `label` (e.g. the month) skips completed stages.
    """

    def train_models() -> None:
        # Repartition because Spark splits the input by size, which is a poor proxy for training cost.
        features_df = repartition_by_keys(
            warehouse.features.read(), "symbol", tasks_per_core=_FITTING_TASKS_PER_CORE
        )
        train_per_symbol(features_df, warehouse.bars.read(), warehouse, settings)

    stages = {
        "bars": lambda: bar_jobs.upsert_files(files_df, warehouse),
        "features": lambda: feature_jobs.rebuild(warehouse.bars.read(), warehouse),
        "models": train_models,
    }
    for name, run_stage in stages.items():
        marker_path = warehouse.path(f"retrain_progress/{label}/{name}.done")
        if label and storage.exists(warehouse.spark, marker_path):
            logger.info("retraining %s: stage %s is already done", label, name)
            continue
        try:
            with scope(warehouse.spark):
                run_stage()
        except Exception as error:
            raise StageFailed(f"retraining stopped at stage '{name}'") from error
        if label:
            storage.touch(warehouse.spark, marker_path)
    return training_status(warehouse)


def download_and_retrain(
    watchlists_df: DataFrame,
    service: MarketData,
    fetched_at: datetime,
    warehouse: Warehouse,
    label: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Download all watchlist symbols, then `retrain`. Abort if a download fails to avoid training on stale bars."""
    try:
        download.require_complete(
            download.download_bars(
                watchlists_df, service, fetched_at, warehouse, retry=retry
            )
        )
    except ConnectionError as error:
        raise StageFailed("retraining stopped at stage 'download'") from error
    return retrain(
        read_input(warehouse.spark, warehouse.path("downloads"), "bar_files"),
        warehouse,
        label,
        settings,
    )


def training_status(warehouse: Warehouse) -> DataFrame:
    """Return the available history and selected model, if any, for each symbol with stored bars."""
    bars_by_symbol = warehouse.bars.read().groupBy("symbol")
    history_df = bars_by_symbol.agg(
        F.count("*").alias("n_bars"), F.max("bar_date").alias("last_bar_date")
    )
    models_df = warehouse.models.read().select("symbol", "algo", "accuracy")
    joined_df = history_df.join(warehouse.feature_audit.read(), "symbol", "left").join(
        models_df, "symbol", "left"
    )
    return joined_df.selectExpr(
        "symbol",
        "n_bars",
        "last_bar_date",
        "coalesce(rows_after, 0) AS n_feature_rows",
        f"floor({rules.TRAIN_FRACTION}D * n_feature_rows) AS n_train",
        "n_feature_rows - n_train AS n_test",
        "algo IS NOT NULL AS trained",
        "algo AS best_algo",
        "accuracy AS best_accuracy",
    )
