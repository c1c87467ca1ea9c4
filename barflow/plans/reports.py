"""Queries that report on accounts and their positions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.report import write_report
from barflow.operators import components, holdings, performance, symbol_correlation
from barflow.operators.indicators import with_returns
from barflow.plans import AS_OF
from barflow.sources.inputs import read_clean_bars, read_input, read_inputs
from barflow.sources.warehouse import Warehouse


def performance_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the performance report and return its summary section: one row of key metrics per account.

    The job also writes the positions, closed orders and equity curve sections.
    """
    tables = (
        "accounts",
        "open_positions",
        "watchlists",
        "broker_orders",
        "run_log",
        "index_bars",
    )
    return write_report(
        *read_inputs(spark, data_dir, *tables), as_of.date(), Warehouse.temporary(spark)
    )["summary"]


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's current value, profit and position count."""
    return performance.account_summary(
        *read_inputs(spark, data_dir, "accounts", "open_positions")
    )


def open_positions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions with numeric fields parsed, flagging those on a watchlist and thus subject to exit rules."""
    return holdings.build_positions_report(
        *read_inputs(spark, data_dir, "open_positions", "watchlists")
    )


def trade_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and buy, sell and skip actions per account."""
    return performance.count_actions(
        *read_inputs(spark, data_dir, "accounts", "run_log")
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's portfolio value and starting cash per run, for charting."""
    return performance.equity_curve(read_input(spark, data_dir, "run_log"))


def risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max and min logged value and their percentage difference, per account with at least two runs."""
    return performance.risk_metrics(read_input(spark, data_dir, "run_log"))


def running_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown per account."""
    return performance.compute_max_drawdown(read_input(spark, data_dir, "run_log"))


def benchmark_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each account's return with the index fund's return over the same period."""
    accounts_df, run_log_df, index_bars_df = read_inputs(
        spark, data_dir, "accounts", "run_log", "index_bars"
    )
    return performance.compare_to_benchmark(
        accounts_df, run_log_df, index_bars_df, as_of.date()
    )


def equity_versus_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative account, index and excess returns per account and day."""
    return performance.equity_versus_index(
        *read_inputs(spark, data_dir, "run_log", "index_bars")
    )


def symbol_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total exposure per symbol across all accounts, at cost and at the latest valid market price."""
    return holdings.compute_exposure(
        *read_inputs(spark, data_dir, "open_positions", "market_trades")
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of symbols that share a watchlist.

    Position sizing ignores correlation, so a high value means more risk than intended.
    """
    returns_df = with_returns(read_clean_bars(spark, data_dir))
    return symbol_correlation.compute_watchlist_correlations(
        read_input(spark, data_dir, "watchlists"), returns_df
    )


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist symbols into connected components linked by high correlations.

    Positions within a group are effectively a single exposure.
    """
    watchlists_df = read_input(spark, data_dir, "watchlists")
    return components.correlated_groups(
        watchlists_df, watchlist_correlations(spark, data_dir)
    )
