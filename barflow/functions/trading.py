"""Trading rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow import rules
from barflow.functions import as_column


def predicted_class(p_up: Column | str) -> Column:
    """Return 1 (up) if `p_up` is above 0.5 and 0 (down) if it is 0.5 or below."""
    return (as_column(p_up) > 0.5).cast("int")


def is_buy(
    prediction: Column | str, p_up: Column | str, threshold: float = rules.BUY_THRESHOLD
) -> Column:
    """Check whether the predicted class is up and `p_up` meets the buy threshold."""
    return (as_column(prediction) == 1) & (as_column(p_up) >= threshold)


def trade_signal(
    prediction: Column | str, p_up: Column | str, threshold: float = rules.BUY_THRESHOLD
) -> Column:
    """Return ``BUY`` or ``HOLD``, defaulting to ``HOLD`` for a null score."""
    return F.when(is_buy(prediction, p_up, threshold), "BUY").otherwise("HOLD")


def size_pct(confidence: Column | str) -> Column:
    """Return the percentage of cash to invest at this confidence, or 0 below the lowest tier."""
    tiers = [
        F.when(as_column(confidence) >= min_confidence, pct)
        for min_confidence, pct in rules.SIZE_TIERS
    ]
    return F.coalesce(*tiers, F.lit(0))


def exit_reason(pnl: Column | str) -> Column:
    """Return ``stop_loss`` or ``take_profit`` if the fractional P&L reaches that threshold, otherwise null."""
    pnl = as_column(pnl)
    return F.when(pnl <= rules.STOP_LOSS, "stop_loss").when(
        pnl >= rules.TAKE_PROFIT, "take_profit"
    )


def is_closed(order_status: Column | str) -> Column:
    """Check whether the status is terminal, meaning the order can no longer be filled."""
    return as_column(order_status).isin(*rules.CLOSED_STATUSES)
