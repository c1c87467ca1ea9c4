"""Queries that stream an input table until all available data is processed, then return the sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.columns import OHLCV
from barflow.jobs.bars import clean_history
from barflow.jobs.training import save_symbol_models
from barflow.operators.features import feature_table
from barflow.sources.inputs import read_input, stream_input
from barflow.sources.warehouse import Warehouse
from barflow.streaming import accounts, bars, trades


def stream_bar_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV downloads into an initially empty bar table."""
    warehouse = Warehouse.temporary(spark)
    bars.file_ingest(stream_input(spark, data_dir, "bar_files"), warehouse).drain()
    return warehouse.bars.read().select(
        "symbol", "bar_date", *OHLCV, "file_id", "fetched_at"
    )


def stream_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the live feature table from a stream of daily bars, which may arrive out of order."""
    warehouse = Warehouse.temporary(spark)
    bars.live_features(stream_input(spark, data_dir, "daily_bars"), warehouse).drain()
    return warehouse.live_features.read()


def stream_model_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each symbol as its CSV download arrives and return the resulting signals."""
    warehouse = Warehouse.temporary(spark)
    history_df = clean_history(read_input(spark, data_dir, "daily_bars"), warehouse)
    save_symbol_models(feature_table(history_df), warehouse)
    bars.model_signals(stream_input(spark, data_dir, "bar_files"), warehouse).drain()
    return warehouse.signals.read()


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of trades into minute bars. A late-arriving trade updates its bar."""
    warehouse = Warehouse.temporary(spark)
    trades.minute_bars(
        stream_input(spark, data_dir, "market_trades"), warehouse
    ).drain()
    return warehouse.minute_bars.read()


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest trade per symbol from a stream of trades."""
    warehouse = Warehouse.temporary(spark)
    trades.latest_prices(
        stream_input(spark, data_dir, "market_trades"), warehouse
    ).drain()
    return warehouse.latest_prices.read()


def stream_exit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first trade that hit each position's stop-loss or take-profit threshold.

    The daily trading run checks positions only once; these alerts cover the time between runs.
    """
    warehouse = Warehouse.temporary(spark)
    positions_df = read_input(spark, data_dir, "open_positions")
    trades.exit_alerts(
        stream_input(spark, data_dir, "market_trades"), positions_df, warehouse
    ).drain()
    return warehouse.exit_alerts.read()


def stream_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the open orders per account and symbol from a stream of order updates."""
    warehouse = Warehouse.temporary(spark)
    snapshot_df = read_input(spark, data_dir, "broker_orders")
    accounts.pending_symbols(
        stream_input(spark, data_dir, "order_updates"), snapshot_df, warehouse
    ).drain()
    return warehouse.pending_symbols.read()


def stream_account_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts and the latest, min and max value per account from a stream of run records."""
    warehouse = Warehouse.temporary(spark)
    accounts.account_figures(
        stream_input(spark, data_dir, "run_log"), warehouse
    ).drain()
    return warehouse.account_figures.read()
