"""Technical indicators over ordered bars.

Training, live scoring, intraday bars and individual trades all use `with_indicators`, which keeps their
features consistent. All windows share one partitioning, so only one shuffle is needed, and Spark prunes
windows whose columns the caller does not select. A null operand or a zero divisor yields null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barflow import rules
from barflow.operators import ewma

# Rolling window lengths and EWMA spans, in bars.
SHORT, LONG, RSI_BARS, SLOPE_BARS = 10, 50, 14, 5
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
SESSIONS_PER_YEAR = 252

# Number of bars before all indicators are populated. The long moving average's slope takes the longest.
WARM_UP_BARS = LONG + SLOPE_BARS - 1

# Maximum lookback of any indicator, determined by the slow EWMA.
EWMA_LOOKBACK_BARS = ewma.lookback_rows(SLOW_SPAN)

# Row-level indicators. They are computed last to keep rows narrow during the window operations.
_INDICATOR_EXPRS = (
    "(close_price - open_price) / open_price AS return_oc",
    "(open_price - previous_close) / previous_close AS overnight_gap",
    "(high_price - previous_close) / previous_close AS upside",
    "(low_price - previous_close) / previous_close AS downside",
    "(close_price - ma_10) / ma_10 AS price_vs_ma10",
    "(close_price - ma_50) / ma_50 AS price_vs_ma50",
    "(ma_10 - ma_50) / ma_50 AS ma_diff",
    "try_divide(volatility_10, volatility_50) AS vol_ratio",
    f"volatility_10 * sqrt({SESSIONS_PER_YEAR}) AS volatility_annual",
    "(high_price - low_price) / close_price AS intraday_range",
    "try_divide(close_price - low_price, high_price - low_price) AS close_position",
    "100 * try_divide(avg_gain, avg_gain + avg_loss) AS rsi",
    "macd - macd_signal AS macd_hist",
    "macd / close_price AS macd_norm",
    "macd_signal / close_price AS macd_signal_norm",
    "(macd - macd_signal) / close_price AS macd_hist_norm",
    "try_divide(volume, volume_ma_10) AS volume_ratio",
    "try_divide(volume_ma_10, volume_ma_50) AS volume_trend",
    "return_cc * try_divide(volume, volume_ma_10) AS price_volume",
)


def with_returns(
    bars: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("bar_date",),
) -> DataFrame:
    """Add a 1-based ``bar_no``, the current and next close-to-close returns, and the ``target`` label.

    The last bar's next return is null, and its label is 0.
    """
    window_spec = _window_spec_sql(keys, order)
    windowed = bars.selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS bar_no",
        f"lag(close_price) OVER ({window_spec}) AS previous_close",
        f"lead(close_price) OVER ({window_spec}) / close_price - 1 AS next_return",
    )
    return windowed.selectExpr(
        "*",
        "close_price / previous_close - 1 AS return_cc",
        f"IF(next_return > {rules.UP_THRESHOLD}D, 1, 0) AS target",
    )


def with_indicators(
    bars: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] = ("bar_date",),
    time: str = "bar_date",
) -> DataFrame:
    """Add the `with_returns` columns, all indicators and the weekday of `time`. Expects valid bars."""
    window_spec = _window_spec_sql(keys, order)
    rolling_stats = _with_long_windows(
        _with_short_windows(with_returns(bars, keys, order), window_spec), window_spec
    )
    windowed = _with_macd(_with_slopes(rolling_stats, window_spec), keys)
    return windowed.selectExpr(
        "*", *_INDICATOR_EXPRS, f"weekday({time}) AS day_of_week"
    )


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _with_short_windows(bars: DataFrame, window_spec: str) -> DataFrame:
    """Add short-window rolling means and volatility, which are null until their window is full."""

    def over_clause(length: int) -> str:
        return f"OVER ({window_spec} ROWS {length - 1} PRECEDING)"

    def rolling_mean_sql(expr: str, length: int) -> str:
        return f"IF(bar_no >= {length}, sum({expr}) {over_clause(length)} / {length}, NULL)"

    return bars.selectExpr(
        "*",
        f"{rolling_mean_sql('close_price', SHORT)} AS ma_10",
        f"{rolling_mean_sql('double(volume)', SHORT)} AS volume_ma_10",
        f"{rolling_mean_sql('abs(ln(high_price / low_price))', SHORT)} / sqrt(4 * ln(2)) AS parkinson_vol",
        f"{rolling_mean_sql('return_cc', SHORT)} AS mean_return",
        f"IF(bar_no > {SHORT}, stddev_samp(return_cc) {over_clause(SHORT)}, NULL) AS volatility_10",
        # greatest ignores nulls, so the first bar's gain and loss are both 0.
        f"{rolling_mean_sql('greatest(close_price - previous_close, 0)', RSI_BARS)} AS avg_gain",
        f"{rolling_mean_sql('greatest(previous_close - close_price, 0)', RSI_BARS)} AS avg_loss",
    )


def _with_long_windows(bars: DataFrame, window_spec: str) -> DataFrame:
    """Add long-window means and volatility by combining consecutive, non-overlapping short windows.

    Spark recomputes a sliding frame for every row, so this is much faster than aggregating over a long frame.
    """
    part_cols = [f"part_{i}" for i in range(LONG // SHORT)]
    short_stats = "struct(ma_10, volume_ma_10, mean_return, volatility_10)"
    lag_exprs = [
        f"lag({short_stats}, {i * SHORT}) OVER ({window_spec}) AS {part}"
        for i, part in enumerate(part_cols)
    ]

    def sum_sql(template: str) -> str:
        return f"({' + '.join(template.format(part) for part in part_cols)})"

    # Center on the latest short window's mean so that constant returns give exactly zero variance.
    offset = "({0}.mean_return - mean_return)"
    within_sum_sq = f"{SHORT - 1} * {sum_sql('{0}.volatility_10 * {0}.volatility_10')}"
    between_sum_sq = f"{SHORT} * ({sum_sql(f'{offset} * {offset}')} - {sum_sql(offset)} * {sum_sql(offset)} / {len(part_cols)})"
    return bars.selectExpr("*", *lag_exprs).selectExpr(
        f"* EXCEPT (mean_return, {', '.join(part_cols)})",
        f"{sum_sql('{0}.ma_10')} / {len(part_cols)} AS ma_50",
        f"{sum_sql('{0}.volume_ma_10')} / {len(part_cols)} AS volume_ma_50",
        f"sqrt(({within_sum_sq} + {between_sum_sq}) / {LONG - 1}) AS volatility_50",
    )


def _with_slopes(bars: DataFrame, window_spec: str) -> DataFrame:
    source_cols = {
        "ma_10_slope": "ma_10",
        "ma_50_slope": "ma_50",
        "vol_change": "volatility_10",
    }
    slope_exprs = (
        f"try_divide({column}, lag({column}, {SLOPE_BARS}) OVER ({window_spec})) - 1 AS {name}"
        for name, column in source_cols.items()
    )
    return bars.selectExpr("*", *slope_exprs)


def _with_macd(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    bars_with_blocks = ewma.with_blocks(bars, "bar_no", EWMA_LOOKBACK_BARS)
    ewma_specs = {
        "ema_12": ("close_price", FAST_SPAN),
        "ema_26": ("close_price", SLOW_SPAN),
    }
    macd_df = ewma.with_ewma(
        bars_with_blocks, keys, EWMA_LOOKBACK_BARS, ewma_specs
    ).selectExpr("*", "ema_12 - ema_26 AS macd")
    return ewma.with_ewma(
        macd_df, keys, EWMA_LOOKBACK_BARS, {"macd_signal": ("macd", SIGNAL_SPAN)}
    )
