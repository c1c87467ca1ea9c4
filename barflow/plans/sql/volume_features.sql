-- uses: daily_indicators
SELECT symbol, bar_date, volume_ma_10, volume_ma_50, volume_ratio, volume_trend, price_volume
FROM daily_indicators
