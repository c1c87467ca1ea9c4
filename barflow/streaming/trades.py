"""Streaming jobs for the trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators import holdings, trades
from barflow.operators.signals import ACCOUNT_SYMBOL_KEY
from barflow.operators.versions import get_rows_to_upsert
from barflow.session import run_concurrently
from barflow.sources.warehouse import Warehouse
from barflow.streaming.runner import Stream


def minute_bars(feed: DataFrame, warehouse: Warehouse) -> Stream:
    """Upsert the one-minute bars created or revised by incoming trades, however late they arrive.

    The stream is stateless. Trades are partitioned by event-time hour, and each micro-batch reads only the
    affected hours to recompute its bars.
    """
    minute_expr = "timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01 00:00:00', traded_at) AS minute"

    def process_batch(batch_df: DataFrame) -> None:
        new_trades = trades.filter_valid_trades(batch_df)
        journal = warehouse.streamed_trades
        stored_trades = journal.read(journal.periods_of(new_trades)).selectExpr(
            "*", minute_expr
        )
        affected_trades = stored_trades.join(
            new_trades.selectExpr("symbol", minute_expr).distinct(),
            ["symbol", "minute"],
            "left_semi",
        )
        bars = trades.minute_bars(
            new_trades.unionByName(affected_trades.drop("minute"))
        )
        run_concurrently(
            warehouse.spark,
            lambda: journal.record(new_trades),
            lambda: warehouse.minute_bars.upsert(bars),
        )

    return Stream("minute_bars", feed, process_batch, warehouse)


def latest_prices(feed: DataFrame, warehouse: Warehouse) -> Stream:
    """Upsert the latest trade for each symbol. The streaming state holds one row per symbol."""
    return Stream(
        "latest_prices",
        trades.latest_prices(feed),
        warehouse.latest_prices.upsert,
        warehouse,
    )


def exit_alerts(feed: DataFrame, positions: DataFrame, warehouse: Warehouse) -> Stream:
    """Upsert one alert per position: the earliest trade to hit its stop-loss or take-profit, even if it arrives late."""

    def process_batch(batch_df: DataFrame) -> None:
        stored_alerts = warehouse.exit_alerts.read()
        alerts_before_batch = stored_alerts.where(
            F.col("traded_at") < batch_df.agg(F.min("traded_at")).scalar()
        )
        candidate_alerts = holdings.find_first_exit_triggers(
            positions.join(alerts_before_batch, ACCOUNT_SYMBOL_KEY, "left_anti"),
            batch_df,
        )
        warehouse.exit_alerts.upsert(
            get_rows_to_upsert(
                candidate_alerts,
                stored_alerts,
                ACCOUNT_SYMBOL_KEY,
                trades.TRADE_ORDER,
                newer=False,
            )
        )

    return Stream("exit_alerts", feed, process_batch, warehouse)
