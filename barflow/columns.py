"""Column lists shared by the feature, training and scoring jobs."""

PRICES = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*PRICES, "volume")

# Columns that the feature table adds to each bar, in schema order.
FEATURE_TABLE_COLUMNS = (
    "return_cc",
    "return_oc",
    "overnight_gap",
    "upside",
    "downside",
    "ma_10",
    "ma_50",
    "price_vs_ma10",
    "price_vs_ma50",
    "ma_diff",
    "ma_10_slope",
    "ma_50_slope",
    "volatility_10",
    "volatility_50",
    "vol_ratio",
    "volatility_annual",
    "parkinson_vol",
    "vol_change",
    "intraday_range",
    "close_position",
    "rsi",
    "macd_norm",
    "macd_signal_norm",
    "macd_hist_norm",
    "volume_ma_10",
    "volume_ma_50",
    "volume_ratio",
    "volume_trend",
    "price_volume",
    "day_of_week",
    "target",
)

# Moving averages in dollars or shares are not comparable across years or symbols, so they are not model inputs.
_NON_MODEL_COLUMNS = ("ma_10", "ma_50", "volume_ma_10", "volume_ma_50", "target")
MODEL_FEATURES = tuple(
    name for name in FEATURE_TABLE_COLUMNS if name not in _NON_MODEL_COLUMNS
)
