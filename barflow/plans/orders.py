"""Queries over broker orders and their fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import orders as jobs
from barflow.operators import fills, orders
from barflow.sources.inputs import read_input, read_inputs
from barflow.sources.warehouse import Warehouse


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed and return each order's latest state, marked as inserted, updated or unchanged."""
    warehouse = Warehouse.temporary(spark)
    jobs.load_snapshot(read_input(spark, data_dir, "broker_orders"), warehouse)
    return jobs.merge_updates(read_input(spark, data_dir, "order_updates"), warehouse)


def recent_closed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent closed orders per account, with their fill prices."""
    return orders.recent_closed_orders(read_input(spark, data_dir, "broker_orders"))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and approximate distinct account counts per symbol and month."""
    return orders.estimate_active_accounts(read_input(spark, data_dir, "broker_orders"))


def reconcile_log_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order count mismatches in either direction between the run log and the broker, by day and symbol."""
    return fills.find_order_count_mismatches(
        *read_inputs(spark, data_dir, "run_log", "broker_orders")
    )


def reconcile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that do not reconcile with the broker's fills."""
    return fills.find_position_mismatches(
        *read_inputs(spark, data_dir, "broker_orders", "open_positions")
    )


def fill_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fill's slippage against the last market price at order submission."""
    return fills.compute_slippage(
        *read_inputs(spark, data_dir, "broker_orders", "market_trades")
    )


def realized_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO cost basis and realized profit of each sale."""
    return fills.compute_fifo_realized_profit(
        read_input(spark, data_dir, "broker_orders")
    )
