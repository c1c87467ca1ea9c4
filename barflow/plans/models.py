"""Queries that train classifiers and score bars with them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import scoring, training
from barflow.jobs.bars import clean_history
from barflow.models import evaluation, per_symbol, studies
from barflow.operators.features import feature_table
from barflow.plans import AS_OF
from barflow.sources.inputs import read_clean_bars, read_input
from barflow.sources.warehouse import Warehouse


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(read_clean_bars(spark, data_dir))


def train_symbol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers per symbol with enough history, and report their test accuracy and which was saved."""
    universe_df = read_input(spark, data_dir, "daily_bars")
    models_df = training.train_per_symbol(
        _load_features(spark, data_dir), universe_df, Warehouse.temporary(spark)
    )
    return models_df.selectExpr(
        "symbol",
        "n_train",
        "n_test",
        "rf_accuracy",
        "gb_accuracy",
        "algo AS best_algo",
        "accuracy AS best_accuracy",
    )


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol's test set with its random forest and gradient-boosted models."""
    return per_symbol.holdout_scores(
        per_symbol.fit_candidates(_load_features(spark, data_dir))
    )


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 for each symbol's best model on its test set."""
    return evaluation.class_report(
        per_symbol.holdout_scores(per_symbol.fit_best(_load_features(spark, data_dir)))
    )


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features by gain-based importance for each symbol's best model."""
    return per_symbol.top_features(per_symbol.fit_best(_load_features(spark, data_dir)))


def generate_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of an up move after each symbol's latest complete bar, and the resulting signal.

    The models are trained and saved first; the scoring step only loads them.
    """
    warehouse = Warehouse.temporary(spark)
    training.save_symbol_models(_load_features(spark, data_dir), warehouse)
    return scoring.generate_signals(read_clean_bars(spark, data_dir), warehouse)


def monthly_retrain(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a full retrain on the refreshed bars and summarize each symbol's history and resulting model."""
    warehouse = Warehouse.temporary(spark)
    clean_history(read_input(spark, data_dir, "daily_bars"), warehouse)
    return training.retrain(
        read_input(spark, data_dir, "bar_files"), warehouse, label=f"{as_of:%Y-%m}"
    )


def pooled_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test scores from a random forest and a gradient-boosted model, each trained across all symbols.

    Pooling lets symbols with a short history benefit from other symbols' data.
    """
    return training.train_pooled(
        _load_features(spark, data_dir), Warehouse.temporary(spark)
    )


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bars using walk-forward validation, retraining a pooled random forest at the start of each year.

    This gives a more realistic estimate of live accuracy than a single train/test split.
    """
    return studies.walk_forward(read_clean_bars(spark, data_dir))


def tune_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation accuracy and ROC AUC of pooled random forests across tree depths and leaf sizes."""
    return studies.tune_forest(_load_features(spark, data_dir))


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled gradient-boosted model's training and test loss after each iteration.

    Trees added after the minimum test loss only overfit.
    """
    return studies.loss_curve(_load_features(spark, data_dir))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pooled logistic regression coefficients, showing the sign and magnitude of each feature's effect."""
    return studies.logistic_baseline(_load_features(spark, data_dir))
