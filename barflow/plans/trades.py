"""Queries over the raw trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.features import build_intraday
from barflow.operators import trades
from barflow.sources.inputs import read_input
from barflow.sources.warehouse import Warehouse


def latest_trade_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest trade. Buys are sized at its price, so it is returned as is, even if invalid."""
    return trades.latest_prices(read_input(spark, data_dir, "market_trades"))


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one bar per symbol and traded minute, with volume and VWAP."""
    return trades.minute_bars(read_input(spark, data_dir, "market_trades"))


def intraday_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a feature table on minute bars, with the same features and label as the daily table."""
    return build_intraday(
        read_input(spark, data_dir, "market_trades"), Warehouse.temporary(spark)
    )


def trade_level_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade's sequence number within its symbol and the main indicators as of that trade."""
    return trades.compute_trade_indicators(read_input(spark, data_dir, "market_trades"))


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade reporting latency per venue and day, with approximate percentiles.

    This bounds how stale the latest prices can be.
    """
    return trades.compute_feed_delay(read_input(spark, data_dir, "market_trades"))
