-- uses: daily_indicators, build_feature_table
WITH cells AS (
    SELECT symbol, column_name, cell FROM daily_indicators UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        return_cc, return_oc, overnight_gap, upside, downside,
        ma_10, ma_50, price_vs_ma10, price_vs_ma50, ma_diff, ma_10_slope, ma_50_slope,
        volatility_10, volatility_50, vol_ratio, volatility_annual, parkinson_vol, vol_change,
        intraday_range, close_position, rsi, macd_norm, macd_signal_norm, macd_hist_norm,
        volume_ma_10, volume_ma_50, volume_ratio, volume_trend, price_volume, day_of_week, target))
)
SELECT symbol, column_name, count(*) - count(cell) AS n_missing, count(*) AS rows_before,
       coalesce(any_value(n_complete), 0) AS rows_after
FROM cells LEFT JOIN (SELECT symbol, count(*) AS n_complete FROM build_feature_table GROUP BY symbol) USING (symbol)
GROUP BY symbol, column_name HAVING n_missing > 0
