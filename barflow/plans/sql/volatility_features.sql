-- uses: daily_indicators
SELECT symbol, bar_date, volatility_10, volatility_50, vol_ratio, volatility_annual, vol_change
FROM daily_indicators
