-- uses: indicators
SELECT * FROM (
    SELECT symbol, bar_time, open_price, high_price, low_price, close_price, volume,
           return_cc, return_oc, overnight_gap, upside, downside,
           ma_10, ma_50, price_vs_ma10, price_vs_ma50, ma_diff, ma_10_slope, ma_50_slope,
           volatility_10, volatility_50, vol_ratio, volatility_annual, parkinson_vol, vol_change,
           intraday_range, close_position, rsi, macd_norm, macd_signal_norm, macd_hist_norm,
           volume_ma_10, volume_ma_50, volume_ratio, volume_trend, price_volume, day_of_week, target
    FROM indicators
) WHERE COLUMNS(*) IS NOT NULL
