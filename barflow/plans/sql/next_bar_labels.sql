-- uses: daily_indicators
SELECT symbol, bar_date, day_of_week, next_return, target FROM daily_indicators
