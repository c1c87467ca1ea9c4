"""Valuation of open positions and detection of stop-loss and take-profit triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import rules
from barflow.functions.parsing import plain_decimal, positive_decimal
from barflow.functions.trading import exit_reason
from barflow.operators.joins import join_salted
from barflow.operators.series import Series
from barflow.operators.signals import ACCOUNT_SYMBOL_KEY
from barflow.operators.trades import TRADE_ORDER, filter_valid_trades, latest_prices
from barflow.operators.versions import get_earliest_records
from barflow.scratch import materialize

# Fan-out of the exit search hierarchy: the number of trades or child blocks per parent block.
BLOCK_SIZE = 256


def build_positions_report(positions: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return all positions with parsed numeric fields. Exit rules only apply where ``is_watched`` is true."""
    watched = (
        watchlists.select(*ACCOUNT_SYMBOL_KEY)
        .distinct()
        .selectExpr("*", "true AS is_watched")
    )
    return positions.join(watched, ACCOUNT_SYMBOL_KEY, "left").select(
        *ACCOUNT_SYMBOL_KEY,
        plain_decimal("qty").alias("qty"),
        plain_decimal("avg_entry_price").alias("entry_price"),
        plain_decimal("current_price").alias("current_price"),
        plain_decimal("unrealized_pl").alias("pnl_dollars"),
        (plain_decimal("unrealized_plpc") * 100).alias("pnl_pct"),
        F.col("is_watched").isNotNull().alias("is_watched"),
    )


def filter_long_positions(positions: DataFrame) -> DataFrame:
    """Parse quantity and entry price, and keep the positions where both are positive."""
    return positions.select(
        *ACCOUNT_SYMBOL_KEY,
        positive_decimal("qty").alias("qty"),
        positive_decimal("avg_entry_price").alias("entry_price"),
        "opened_at",
    ).where("qty > 0 AND entry_price > 0")


def compute_exposure(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate long positions by symbol across accounts and value them at the latest valid trade price."""
    positions_by_symbol = filter_long_positions(positions).groupBy("symbol")
    totals = positions_by_symbol.agg(
        F.expr("count(*) AS n_accounts"),
        F.expr("sum(qty) AS total_qty"),
        F.expr("sum(qty * entry_price) AS cost"),
        F.expr("max(qty) / sum(qty) AS largest_share"),
    )
    prices = latest_prices(filter_valid_trades(feed)).selectExpr(
        "symbol", "price AS last_price"
    )
    return totals.join(prices, "symbol", "left").selectExpr(
        "*", "total_qty * last_price AS market_value"
    )


def find_first_exit_triggers(
    positions: DataFrame, feed: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the first trade that triggers each position's stop-loss or take-profit after it was opened.

    A hot symbol has too many positions and trades to join on symbol alone. Instead, trades are aggregated into
    a hierarchy of blocks with min/max price and time statistics, which is searched top-down. At each level, a
    position descends into at most two blocks: the one containing its open time, and the first later block
    whose price range reaches an exit threshold.
    """
    numbered_trades = materialize(
        Series.of(
            filter_valid_trades(feed).drop("shares"), ["symbol"], TRADE_ORDER
        ).rows
    )
    trades = numbered_trades.selectExpr("*", f"(row_no - 1) div {block_size} AS parent")
    position_cols = [*ACCOUNT_SYMBOL_KEY, "entry_price", "opened_at"]
    candidates = filter_long_positions(positions).selectExpr(
        *position_cols, "0L AS parent"
    )
    for blocks in reversed(_build_block_hierarchy(trades, block_size)):
        matching_blocks = join_salted(
            candidates, blocks, ["symbol", "parent"], "account_id"
        ).where(f"last_at > opened_at AND {_exit_condition_sql('low', 'high')}")
        first_blocks = matching_blocks.groupBy(
            *position_cols, F.expr("first_at > opened_at")
        ).agg(F.min("block").alias("parent"))
        candidates = first_blocks.select(*position_cols, "parent")

    triggers = join_salted(
        candidates, trades, ["symbol", "parent"], "account_id"
    ).where(f"traded_at > opened_at AND {_exit_condition_sql('price', 'price')}")
    alerts = triggers.selectExpr(
        *ACCOUNT_SYMBOL_KEY,
        "trade_id",
        "traded_at",
        "price",
        "price / entry_price - 1 AS pnl",
        "row_no",
    )
    return (
        get_earliest_records(alerts, ACCOUNT_SYMBOL_KEY, ["row_no"])
        .drop("row_no")
        .withColumn("reason", exit_reason("pnl"))
    )


def _exit_condition_sql(low_col: str, high_col: str) -> str:
    return f"({low_col} / entry_price - 1 <= {rules.STOP_LOSS}D OR {high_col} / entry_price - 1 >= {rules.TAKE_PROFIT}D)"


def _build_block_hierarchy(trades: DataFrame, block_size: int) -> list[DataFrame]:
    """Aggregate trades into levels of blocks, bottom-up, until each symbol's top level has a single parent."""
    max_trade_count = trades.agg(F.max("row_no")).first()[0] or 0
    children = trades.selectExpr(
        "symbol",
        "parent",
        "price AS low",
        "price AS high",
        "traded_at AS first_at",
        "traded_at AS last_at",
    )
    levels = []
    while block_size ** (len(levels) + 1) < max_trade_count:
        blocks = children.groupBy("symbol", F.col("parent").alias("block")).agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        children = blocks.selectExpr("*", f"block div {block_size} AS parent")
        levels.append(children)
    return levels
