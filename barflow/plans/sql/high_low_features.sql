-- uses: daily_indicators
SELECT symbol, bar_date, intraday_range, close_position, parkinson_vol FROM daily_indicators
