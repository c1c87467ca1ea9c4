"""Queries that evaluate the scores published by deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.models import evaluation
from barflow.operators import signals
from barflow.sources.inputs import read_clean_bars, read_input


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published scores that have a next bar, with that bar's return and whether the prediction was correct."""
    scores_df = signals.get_final_scores(read_input(spark, data_dir, "model_scores"))
    return evaluation.with_next_bar_returns(scores_df, read_clean_bars(spark, data_dir))


def best_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the more accurate algorithm per symbol, comparing only dates on which both published scores."""
    return evaluation.compare_algorithms(score_outcomes(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for the published scores, by symbol and algorithm."""
    return evaluation.class_report(score_outcomes(spark, data_dir))


def confidence_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate and mean return per algorithm and position size tier.

    Larger positions are justified only if their tiers perform better.
    """
    return evaluation.tier_outcomes(score_outcomes(spark, data_dir))


def buy_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buy thresholds from 50% to 90%, reporting the resulting buys and their outcomes per algorithm."""
    return evaluation.threshold_sweep(score_outcomes(spark, data_dir))


def monthly_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, Brier score and ROC AUC per algorithm and month.

    Degrading metrics indicate that the models need retraining.
    """
    outcomes_df = score_outcomes(spark, data_dir).withColumn(
        "month_start", F.trunc("bar_date", "month")
    )
    return evaluation.score_quality(outcomes_df, ["algo", "month_start"])


def signal_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per streak of consecutive BUY signals. A streak's length bounds a position's holding period."""
    return signals.find_buy_streaks(
        signals.get_final_scores(read_input(spark, data_dir, "model_scores"))
    )
