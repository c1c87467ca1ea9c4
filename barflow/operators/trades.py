"""Derive prices, bars and indicators from the raw trade feed, where the row count per symbol is unbounded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.columns import FEATURE_TABLE_COLUMNS, OHLCV, PRICES
from barflow.functions.arithmetic import finite_positive
from barflow.functions.times import seconds_between
from barflow.operators.features import drop_incomplete_rows
from barflow.operators.indicators import EWMA_LOOKBACK_BARS, with_indicators
from barflow.operators.series import Series
from barflow.operators.versions import get_latest_records
from barflow.scratch import materialize

TRADE_ORDER = ["traded_at", "trade_id"]

# A trade is late if it is reported more than this many seconds after execution.
LATE_AFTER_SECONDS = 60

# Accuracy for approx_percentile: the rank error is at most the trade count divided by this value.
_QUANTILE_ACCURACY = 5000


def filter_valid_trades(feed: DataFrame) -> DataFrame:
    """Return the trades with a valid price and size. Does not deduplicate."""
    valid_trades = feed.where(finite_positive("price") & (F.col("shares") > 0))
    return valid_trades.select("trade_id", "symbol", "traded_at", "price", "shares")


def latest_prices(feed: DataFrame) -> DataFrame:
    """Return each symbol's latest trade with its reported price and a ``usable`` flag for that price."""
    latest = get_latest_records(
        feed.select("symbol", "trade_id", "traded_at", "price"), ["symbol"], TRADE_ORDER
    )
    return latest.withColumn("usable", finite_positive("price"))


def minute_bars(feed: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated trades into one-minute bars per symbol. Empty minutes produce no bar."""
    grouped = (
        filter_valid_trades(feed)
        .distinct()
        .groupBy("symbol", F.window("traded_at", "1 minute"))
    )
    bars = grouped.agg(
        F.expr("min_by(price, (traded_at, trade_id)) AS open_price"),
        F.expr("max(price) AS high_price"),
        F.expr("min(price) AS low_price"),
        F.expr("max_by(price, (traded_at, trade_id)) AS close_price"),
        F.expr("sum(shares) AS volume"),
        F.expr("count(*) AS n_trades"),
        F.expr("sum(price * shares) / sum(shares) AS vwap"),
    )
    return bars.selectExpr(
        "symbol", "window.start AS bar_start", *OHLCV, "n_trades", "vwap"
    )


def compute_intraday_features(feed: DataFrame) -> DataFrame:
    """Compute the feature table from minute bars. Windows continue across empty minutes and overnight gaps."""
    bars = materialize(minute_bars(feed).select("symbol", "bar_start", *OHLCV))
    series = Series.of(bars, ["symbol"], ["bar_start"])
    features = series.windowed(
        partial(with_indicators, time="bar_start"),
        preceding=EWMA_LOOKBACK_BARS,
        following=1,
    )
    return drop_incomplete_rows(features).selectExpr(
        "symbol", "bar_start", *OHLCV, *FEATURE_TABLE_COLUMNS
    )


def compute_trade_indicators(feed: DataFrame) -> DataFrame:
    """Compute tick-level indicators, treating each valid trade as a single-price bar."""

    def with_tick_indicators(
        trades: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        bars = trades.selectExpr(
            "*", *(f"price AS {name}" for name in PRICES), "0L AS volume"
        )
        return with_indicators(bars, keys, order_by, time="traded_at")

    series = Series.of(
        filter_valid_trades(feed).drop("shares"), ["symbol"], TRADE_ORDER
    )
    return series.windowed(
        with_tick_indicators, preceding=EWMA_LOOKBACK_BARS
    ).selectExpr(
        "trade_id",
        "symbol",
        "traded_at",
        "row_no AS trade_no",
        "price",
        "ma_50",
        "volatility_50",
        "rsi",
        "ema_12",
        "ema_26",
        "macd_hist_norm",
    )


def compute_feed_delay(feed: DataFrame) -> DataFrame:
    """Compute trade reporting latency in seconds per venue and day. Percentiles are approximate."""
    delays = feed.select(
        "trade_id",
        F.coalesce("venue", F.lit("unknown")).alias("venue"),
        F.col("traded_at").cast("date").alias("trade_date"),
        seconds_between("traded_at", "reported_at").cast("double").alias("delay"),
    ).distinct()
    daily_stats = delays.groupBy("venue", "trade_date").agg(
        F.expr("count(*) AS n_trades"),
        F.expr(f"count_if(delay > {LATE_AFTER_SECONDS}) AS n_late"),
        F.expr("max(delay) AS max_delay"),
        F.expr(
            f"approx_percentile(delay, array(0.5D, 0.95D, 0.99D), {_QUANTILE_ACCURACY}) AS estimates"
        ),
    )
    return daily_stats.selectExpr(
        "* EXCEPT (estimates)",
        "estimates[0] AS delay_p50",
        "estimates[1] AS delay_p95",
        "estimates[2] AS delay_p99",
    )
