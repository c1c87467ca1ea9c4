"""Queries for the daily trading run, from signals to decisions, orders and log records."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import delivery, scoring, training
from barflow.jobs import trading as jobs
from barflow.operators import decisions, orders, signals, sizing
from barflow.operators.features import feature_table
from barflow.operators.trades import latest_prices
from barflow.plans import AS_OF
from barflow.sources.inputs import read_book, read_clean_bars, read_input
from barflow.sources.services import FolderBroker
from barflow.sources.warehouse import Warehouse


def _read_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.get_latest_scores(read_input(spark, data_dir, "model_scores"))


def _compute_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decisions.decide(
        watchlist_signals(spark, data_dir), read_book(spark, data_dir)
    )


def watchlist_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading signal and confidence for each account and watchlist symbol."""
    watchlists_df = read_input(spark, data_dir, "watchlists")
    return signals.build_watchlist_signals(
        watchlists_df, _read_latest_scores(spark, data_dir)
    )


def stale_order_cancels(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the day's cancellations: open buy orders with no current BUY signal."""
    stale_df = orders.find_stale_orders(
        read_input(spark, data_dir, "broker_orders"), watchlist_signals(spark, data_dir)
    )
    return (
        Warehouse.temporary(spark)
        .cancel_intents.append(as_of.date(), stale_df)
        .drop("run_date")
    )


def pending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders still open after the day's cancellations, per account and symbol. These block new buys."""
    orders_df = read_input(spark, data_dir, "broker_orders")
    return orders.get_pending_after_cancels(
        orders_df, watchlist_signals(spark, data_dir)
    )


def position_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sell or hold decision for each watchlist position, with the rule that applied."""
    positions_df = read_input(spark, data_dir, "open_positions")
    return decisions.position_exits(watchlist_signals(spark, data_dir), positions_df)


def position_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dollar amount and share quantity for each BUY signal, as if it were the account's only buy."""
    accounts_df = read_input(spark, data_dir, "accounts")
    prices_df = latest_prices(read_input(spark, data_dir, "market_trades"))
    return sizing.size_buys_independently(
        watchlist_signals(spark, data_dir), accounts_df, prices_df
    )


def execute_trades(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the day's decision for each watchlist symbol of every account with a parseable cash balance.

    The job stores the cancellations, decisions and resulting orders.
    """
    book = read_book(spark, data_dir)
    scores_df = _read_latest_scores(spark, data_dir)
    return jobs.execute_trades(
        book, scores_df, as_of, Warehouse.temporary(spark)
    ).select(*decisions.DECISION_COLUMNS)


def order_intents(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store and return the day's market orders, numbered per account in watchlist order."""
    intents_df = decisions.order_intents(_compute_decisions(spark, data_dir))
    stored_df = Warehouse.temporary(spark).order_intents.append(
        as_of.date(), intents_df
    )
    return stored_df.select(
        *signals.ACCOUNT_SYMBOL_KEY,
        "run_date",
        "send_no",
        "side",
        "qty",
        "order_type",
        "time_in_force",
    )


def decision_log_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Format the day's decisions as run log records."""
    formatted_df = decisions.with_action_text(
        _compute_decisions(spark, data_dir), as_of.isoformat()
    )
    return decisions.log_records(formatted_df).drop("list_rank")


def daily_trading_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily trading job on published scores and return a summary per eligible account.

    The job skips weekends and accounts that have already run, and logs one record per remaining account.
    """
    return jobs.run_day(
        read_book(spark, data_dir),
        partial(_read_latest_scores, spark, data_dir),
        as_of,
        Warehouse.temporary(spark),
        earlier_log=read_input(spark, data_dir, "run_log"),
    )


def daily_run_from_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily trading job on signals from the saved per-symbol models and return its decisions.

    The models are trained and saved first. Symbols that cannot be scored default to HOLD.
    """
    warehouse = Warehouse.temporary(spark)
    bars_df = read_clean_bars(spark, data_dir)
    training.save_symbol_models(feature_table(bars_df), warehouse)
    jobs.run_day(
        read_book(spark, data_dir),
        partial(scoring.generate_signals, bars_df, warehouse),
        as_of,
        warehouse,
    )
    return warehouse.decisions.read(as_of.date()).select(*decisions.DECISION_COLUMNS)


def submit_broker_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Submit the day's cancellations and orders to a file-based gateway and return one receipt for each."""
    warehouse = Warehouse.temporary(spark)
    jobs.execute_trades(
        read_book(spark, data_dir),
        _read_latest_scores(spark, data_dir),
        as_of,
        warehouse,
    )
    return delivery.deliver(
        warehouse, as_of.date(), FolderBroker(warehouse.path("gateway"))
    )
