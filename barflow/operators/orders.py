"""Broker order operators: current state, stale and pending orders, and activity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.parsing import plain_decimal
from barflow.functions.trading import is_closed
from barflow.operators.joins import join_adaptively
from barflow.operators.signals import ACCOUNT_SYMBOL_KEY
from barflow.operators.versions import get_latest_records, get_rows_to_upsert

# Sort key for order versions; the highest is the latest. Snapshot rows have a null update_id, which sorts first.
VERSION_ORDER = ["updated_at", "update_id"]

RECENT_ORDERS = 20

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error under one percent.
_SKETCH_BITS = 14


def snapshot_to_updates(snapshot: DataFrame) -> DataFrame:
    """Convert the broker's order snapshot to the update feed schema."""
    return snapshot.selectExpr("CAST(NULL AS bigint) AS update_id", "*")


def get_order_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert: the latest update for each order, if it is newer than any stored version."""
    return get_rows_to_upsert(
        get_latest_records(updates, ["order_id"], VERSION_ORDER),
        existing,
        ["order_id"],
        VERSION_ORDER,
    )


def open_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that can still be filled."""
    return orders.where(~is_closed("order_status"))


def find_stale_orders(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Return open buy orders whose symbol has no BUY signal on the account's watchlist, with a ``reason``."""
    open_buys = open_orders(orders).where("side = 'buy'")
    joined = join_adaptively(
        open_buys,
        signals.select(*ACCOUNT_SYMBOL_KEY, "trade_signal"),
        ACCOUNT_SYMBOL_KEY,
        "left",
    )
    return joined.where("trade_signal IS DISTINCT FROM 'BUY'").selectExpr(
        "order_id",
        *ACCOUNT_SYMBOL_KEY,
        "submitted_at",
        "IF(trade_signal IS NULL, 'not_watched', 'hold_signal') AS reason",
    )


def _aggregate_open_orders_by_side(orders: DataFrame) -> DataFrame:
    orders_by_side = open_orders(orders).groupBy(*ACCOUNT_SYMBOL_KEY, "side")
    return orders_by_side.agg(
        F.expr("count(*) AS n"), F.expr("min(submitted_at) AS oldest")
    )


def _combine_side_aggregates(side_aggregates: DataFrame) -> DataFrame:
    return side_aggregates.groupBy(*ACCOUNT_SYMBOL_KEY).agg(
        F.expr("sum(n) AS n_orders"),
        F.expr("sum(IF(side = 'buy', n, 0)) AS n_buys"),
        F.expr("sum(IF(side = 'sell', n, 0)) AS n_sells"),
        F.expr("min(oldest) AS oldest_submitted_at"),
    )


def pending_symbols(orders: DataFrame) -> DataFrame:
    """Return open order counts and the earliest submission time per account and symbol."""
    return _combine_side_aggregates(_aggregate_open_orders_by_side(orders))


def get_pending_after_cancels(orders: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the `pending_symbols` summary, excluding the orders identified by `find_stale_orders`."""
    side_aggregates = _aggregate_open_orders_by_side(orders).join(
        signals, ACCOUNT_SYMBOL_KEY, "left"
    )
    return _combine_side_aggregates(
        side_aggregates.where("side != 'buy' OR trade_signal = 'BUY'")
    )


def recent_closed_orders(orders: DataFrame, limit: int = RECENT_ORDERS) -> DataFrame:
    """Return the latest `limit` closed orders per account. A missing or zero fill price is flagged as pending."""
    recency_window = Window.partitionBy("account_id").orderBy(
        F.desc("submitted_at"), "order_id"
    )
    closed_orders = orders.where(is_closed("order_status")).withColumn(
        "recency", F.row_number().over(recency_window)
    )
    # Spark applies the rank limit in each task before the shuffle, so no task receives all of a hot account's orders.
    recent_orders = closed_orders.where(f"recency <= {limit}")
    return recent_orders.withColumn(
        "fill_price", F.nullifzero(plain_decimal("filled_avg_price"))
    ).selectExpr(
        "account_id",
        "recency",
        "order_id",
        "CAST(submitted_at AS date) AS order_date",
        "upper(side) AS side",
        "symbol",
        "qty",
        "fill_price",
        "fill_price IS NULL AS price_pending",
        "order_status",
    )


def estimate_active_accounts(orders: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct accounts with orders for each symbol."""
    monthly_sketches = orders.groupBy(
        "symbol", F.expr("trunc(CAST(submitted_at AS date), 'month') AS month_start")
    ).agg(
        F.expr("count(*) AS n_orders"),
        F.expr(f"hll_sketch_agg(account_id, {_SKETCH_BITS}) AS accounts"),
    )
    return monthly_sketches.selectExpr(
        "symbol",
        "month_start",
        "n_orders",
        "hll_sketch_estimate(accounts) AS month_accounts",
        """hll_sketch_estimate(hll_union_agg(accounts) OVER (PARTITION BY symbol ORDER BY month_start))
           AS accounts_to_date""",
    )
