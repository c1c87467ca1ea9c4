"""Queries that detect where trading relies on a default value, a suspect price or a late exit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import safeguards
from barflow.plans import AS_OF
from barflow.sources.inputs import read_clean_bars, read_input, read_inputs


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each watchlist symbol has the bars, score and price required for trading."""
    watchlists_df, scores_df, trades_df = read_inputs(
        spark, data_dir, "watchlists", "model_scores", "market_trades"
    )
    return safeguards.check_watchlist_coverage(
        watchlists_df, read_clean_bars(spark, data_dir), scores_df, trades_df
    )


def latest_price_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag latest prices that are outliers against the symbol's recent trades, before they are used to size orders."""
    return safeguards.check_latest_prices(read_input(spark, data_dir, "market_trades"))


def missed_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find market sessions in which an account had no run, leaving its positions unmonitored."""
    return safeguards.find_missed_runs(
        *read_inputs(spark, data_dir, "run_log", "index_bars"), as_of.date()
    )


def exit_rule_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far actual exits overshot the stop-loss and take-profit thresholds, by month."""
    return safeguards.summarize_exit_outcomes(read_input(spark, data_dir, "run_log"))
