-- uses: daily_indicators
SELECT symbol, bar_date, ma_10, ma_50, price_vs_ma10, price_vs_ma50, ma_diff, ma_10_slope, ma_50_slope
FROM daily_indicators
