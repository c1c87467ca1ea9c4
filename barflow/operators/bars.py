"""Cleaning, merging and auditing daily bars.

Clean bars have one row per symbol and day, so each symbol's row count is bounded by the calendar regardless of how
many versions and duplicates were downloaded. Windows over daily data can therefore partition by symbol alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.columns import OHLCV, PRICES
from barflow.operators.indicators import WARM_UP_BARS
from barflow.operators.market_index import skipped_sessions
from barflow.operators.versions import get_latest_records

BAR_KEY = ["symbol", "bar_date"]

_PRICE_LIST = ", ".join(PRICES)
_IS_MISSING = " OR ".join(
    ["volume IS NULL", *(f"{price} IS NULL OR isnan({price})" for price in PRICES)]
)
_IS_OUT_OF_RANGE = f"volume < 0 OR least({_PRICE_LIST}) <= 0 OR greatest({_PRICE_LIST}) = double('inf')"
_REJECTION_REASON = f"CASE WHEN {_IS_MISSING} THEN 'missing_value' WHEN {_IS_OUT_OF_RANGE} THEN 'out_of_range' END"


def get_latest_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar, whether or not it is valid."""
    return get_latest_records(raw_bars, BAR_KEY, ["fetched_at"])


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Return bars with finite, positive OHLC prices and a non-negative volume."""
    return bars.where(f"{_REJECTION_REASON} IS NULL")


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate to the latest bar per symbol and day, then drop invalid bars with no fallback to older versions."""
    return filter_valid_bars(get_latest_bars(raw_bars))


def rejected_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest versions that `clean_bars` rejects, each with its ``reason``."""
    return (
        get_latest_bars(raw_bars)
        .selectExpr("*", f"{_REJECTION_REASON} AS reason")
        .where("reason IS NOT NULL")
    )


def between(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Return bars from `start` (inclusive) to `end` (exclusive). The predicate is pushed down to the scan."""
    return bars.where(f"bar_date >= DATE '{start}' AND bar_date < DATE '{end}'")


def detect_bar_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming bars to upsert, with an ``outcome``: inserted, revised or confirmed.

    The later ``fetched_at`` takes precedence. On a tie the stored bar is kept unless it has a smaller ``file_id``;
    this makes the result independent of the order in which files are applied.
    """
    ohlcv_struct = f"struct({', '.join(OHLCV)})"
    existing = stored.selectExpr(
        *BAR_KEY,
        f"{ohlcv_struct} AS old",
        "fetched_at AS old_at",
        "file_id AS old_file_id",
    )
    upserts = incoming.join(existing, BAR_KEY, "left").where(
        "old_at IS NULL OR fetched_at > old_at OR (fetched_at = old_at AND file_id > old_file_id)"
    )
    return upserts.selectExpr(
        *incoming.columns,
        f"""CASE WHEN old_at IS NULL THEN 'inserted' WHEN {ohlcv_struct} = old THEN 'confirmed' ELSE 'revised' END
            AS outcome""",
    )


def quality_audit(raw_bars: DataFrame) -> DataFrame:
    """Count each symbol's raw rows by data quality outcome, and flag whether enough bars remain for features."""
    versions = raw_bars.groupBy(*BAR_KEY, "fetched_at").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"first({_IS_MISSING}) AS is_missing"),
        F.expr(f"first({_REJECTION_REASON} IS NULL) AS is_clean"),
        F.expr("first(high_price = low_price) AS is_flat"),
        F.expr(
            """first(greatest(open_price, close_price) > high_price
                        OR least(open_price, close_price) < low_price) AS is_inconsistent"""
        ),
    )
    flags = ("is_missing", "is_clean", "is_flat", "is_inconsistent")
    daily_stats = versions.groupBy(*BAR_KEY).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_versions"),
        *(F.expr(f"max_by({flag}, fetched_at) AS {flag}") for flag in flags),
    )
    return daily_stats.groupBy("symbol").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_rows - n_versions) AS n_repeats"),
        F.expr("sum(n_versions - 1) AS n_superseded"),
        F.expr("count_if(is_missing) AS n_missing"),
        F.expr("count_if(NOT is_missing AND NOT is_clean) AS n_out_of_range"),
        F.expr("count_if(is_clean) AS n_clean"),
        F.expr("count_if(is_clean AND is_flat) AS n_flat"),
        F.expr("count_if(is_clean AND is_inconsistent) AS n_inconsistent"),
        F.expr(f"count_if(is_clean) > {WARM_UP_BARS} AS long_enough"),
    )


def find_missing_sessions(bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Find trading session gaps between each symbol's consecutive clean bars."""
    return skipped_sessions(
        bars, "symbol", "bar_date", index_bars, ends=("bar_before", "bar_after")
    )


def most_liquid(bars: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each month's `top_n` symbols by dollar volume, with their share of total market volume."""
    # Sum each month's values (at most 31) in sorted order, so symbols with equal values tie exactly on every run.
    sum_expr = "aggregate(sort_array(collect_list(close_price * volume)), 0D, (so_far, day) -> so_far + day)"
    monthly = bars.groupBy(
        F.trunc("bar_date", "month").alias("month_start"), "symbol"
    ).agg(F.expr(f"{sum_expr} AS dollar_volume"), F.expr("count(*) AS n_bars"))
    market_totals = monthly.groupBy("month_start").agg(
        F.sum("dollar_volume").alias("market_volume")
    )
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(F.desc("dollar_volume"), "symbol")
    )
    # Spark applies the rank limit in every task before the shuffle, so no partition receives a whole month.
    top_symbols = monthly.withColumn("liquidity_rank", rank).where(
        f"liquidity_rank <= {top_n}"
    )
    return top_symbols.join(market_totals, "month_start").selectExpr(
        "month_start",
        "liquidity_rank",
        "symbol",
        "dollar_volume",
        "n_bars",
        "try_divide(dollar_volume, market_volume) AS market_share",
    )
