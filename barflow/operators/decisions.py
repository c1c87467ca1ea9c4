"""Daily trading decisions per account and watchlist symbol, and the resulting orders and log records."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import rules
from barflow.functions.formatting import fixed_point, round_exact
from barflow.functions.parsing import plain_decimal, whole_number
from barflow.functions.trading import exit_reason
from barflow.operators import sizing
from barflow.operators.orders import open_orders
from barflow.operators.signals import ACCOUNT_SYMBOL_KEY

DECISION_COLUMNS = (
    *ACCOUNT_SYMBOL_KEY,
    "list_rank",
    "trade_signal",
    "confidence",
    "action_type",
    "reason",
    "qty",
    "price",
    "dollars",
)

# Maps (action type, reason) to the run log message template and the fields that fill it.
ACTION_TEXTS = {
    ("SELL", "stop_loss"): ("SELL %d shares (stop-loss hit: %s%%)", "qty", "pnl"),
    ("SELL", "take_profit"): ("SELL %d shares (take-profit: %s%%)", "qty", "pnl"),
    ("SELL", "signal"): ("SELL %d shares (signal)", "qty"),
    ("HOLD", "keep"): ("HOLD (keeping %d shares, P/L: %s%%)", "qty", "pnl"),
    ("SKIP", "pending"): ("SKIP (order already pending)",),
    ("BUY", "signal"): (
        "BUY %d shares @ ~$%s (~$%s, %s%% confidence)",
        "qty",
        "price",
        "dollars",
        "confidence",
    ),
    ("SKIP", "no_cash"): ("SKIP (not enough cash for 1 share, need ~$%s)", "price"),
    ("SKIP", "no_signal"): ("SKIP (no position, no buy signal)",),
    ("NONE", "invalid"): ("NONE",),
}


@dataclass(frozen=True)
class Book:
    """Pre-trade snapshot of the broker's tables, the watchlists and the latest price per symbol."""

    accounts: DataFrame
    watchlists: DataFrame
    positions: DataFrame
    orders: DataFrame
    prices: DataFrame

    def restricted_to(self, accounts: DataFrame) -> Book:
        """Return a copy with the given `accounts` and only their orders."""
        return replace(
            self,
            accounts=accounts,
            orders=self.orders.join(accounts, "account_id", "left_semi"),
        )


def _with_exit_rules(signals: DataFrame, positions: DataFrame, how: str) -> DataFrame:
    """Join signals to positions and add ``qty``, ``pnl``, ``action_type`` and ``reason`` (null if not held)."""
    holdings = positions.select(
        *ACCOUNT_SYMBOL_KEY,
        whole_number("qty").alias("qty"),
        plain_decimal("unrealized_plpc").alias("pnl"),
    ).selectExpr(
        *ACCOUNT_SYMBOL_KEY, "IF(qty > 0, qty, NULL) AS qty", "pnl", "true AS is_held"
    )
    joined = signals.join(holdings, ACCOUNT_SYMBOL_KEY, how).withColumn(
        "bound_reached", exit_reason("pnl")
    )
    return joined.selectExpr(
        "* EXCEPT (is_held, bound_reached)",
        """CASE WHEN is_held IS NULL THEN NULL
                WHEN qty IS NULL OR pnl IS NULL THEN 'invalid'
                ELSE coalesce(bound_reached, IF(trade_signal = 'HOLD', 'signal', 'keep')) END AS reason""",
        """CASE WHEN reason = 'invalid' THEN 'NONE' WHEN reason = 'keep' THEN 'HOLD'
                WHEN reason IS NOT NULL THEN 'SELL' END AS action_type""",
    )


def position_exits(signals: DataFrame, positions: DataFrame) -> DataFrame:
    """Apply exit rules to each watchlist position in priority order: stop-loss, take-profit, sell on a HOLD signal."""
    exits = _with_exit_rules(signals, positions, "inner")
    return exits.select(
        *ACCOUNT_SYMBOL_KEY, "trade_signal", "qty", "pnl", "action_type", "reason"
    )


def decide(
    signals: DataFrame, book: Book, unquoted_shares: int = sizing.FALLBACK_SHARES
) -> DataFrame:
    """Return `DECISION_COLUMNS` and ``pnl`` for every signal whose account has a valid cash balance.

    Existing positions follow the exit rules. Other BUY signals are sized as buys unless an order is already pending.
    """
    # Orders for a symbol with a BUY signal are never stale, so any open order for it counts as pending.
    pending = (
        open_orders(book.orders)
        .select(*ACCOUNT_SYMBOL_KEY)
        .distinct()
        .selectExpr("*", "true AS is_pending")
    )
    with_exits = _with_exit_rules(signals, book.positions, "left").join(
        pending, ACCOUNT_SYMBOL_KEY, "left"
    )
    enriched = sizing.with_quotes(with_exits, book.prices).join(
        sizing.get_accounts_with_valid_cash(book.accounts), "account_id"
    )
    flagged = enriched.selectExpr(
        "*",
        "reason IS NULL AND trade_signal = 'BUY' AND is_pending IS NULL AS is_sized",
    )
    return sizing.size_buys_sequentially(flagged, unquoted_shares).selectExpr(
        *ACCOUNT_SYMBOL_KEY,
        "list_rank",
        "trade_signal",
        "confidence",
        "coalesce(action_type, IF(shares > 0, 'BUY', 'SKIP')) AS action_type",
        """CASE WHEN reason IS NOT NULL THEN reason
                WHEN trade_signal != 'BUY' THEN 'no_signal'
                WHEN is_pending THEN 'pending'
                WHEN shares > 0 THEN 'signal'
                ELSE 'no_cash' END AS reason""",
        "IF(is_sized, shares, qty) AS qty",
        "IF(is_sized, price, NULL) AS price",
        "IF(is_sized, dollars, NULL) AS dollars",
        "pnl",
    )


def with_action_text(decisions: DataFrame, run_time: str) -> DataFrame:
    """Add ``decided_at`` and the run log message ``action_text`` to each decision."""
    display_columns = {
        "qty_shown": F.col("qty"),
        "pnl_shown": fixed_point(F.col("pnl") * 100, 2),
        "price_shown": fixed_point("price", 2),
        "dollars_shown": fixed_point("dollars", 0, thousands=True),
        "confidence_shown": fixed_point(F.col("confidence") * 100, 0),
    }
    cases = (
        f"WHEN action_type = '{action_type}' AND reason = '{reason}' "
        f"THEN format_string({', '.join([repr(template), *(f'{field}_shown' for field in fields)])})"
        for (action_type, reason), (template, *fields) in ACTION_TEXTS.items()
    )
    log_columns = {
        "decided_at": F.lit(run_time),
        "action_text": F.expr(f"CASE {' '.join(cases)} END"),
    }
    return (
        decisions.withColumns(display_columns)
        .withColumns(log_columns)
        .drop(*display_columns)
    )


def log_records(decisions: DataFrame) -> DataFrame:
    """Project decisions with action text to the run log schema, plus ``list_rank`` as the sort key."""
    return decisions.select(
        "account_id",
        F.col("symbol").alias("ticker"),
        "decided_at",
        "trade_signal",
        "action_text",
        round_exact("confidence", 4).alias("confidence"),
        "list_rank",
    )


def order_intents(decisions: DataFrame) -> DataFrame:
    """Build one market order per BUY or SELL, at most one per account and symbol, numbered in watchlist order."""
    send_no = F.row_number().over(Window.partitionBy("account_id").orderBy("list_rank"))
    orders = decisions.where("action_type IN ('BUY', 'SELL')").withColumn(
        "send_no", send_no
    )
    return orders.selectExpr(
        *ACCOUNT_SYMBOL_KEY,
        "send_no",
        "lower(action_type) AS side",
        "qty",
        f"'{rules.ORDER_TYPE}' AS order_type",
        f"'{rules.TIME_IN_FORCE}' AS time_in_force",
    )
