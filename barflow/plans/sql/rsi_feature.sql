-- uses: daily_indicators
SELECT symbol, bar_date, avg_gain, avg_loss, rsi FROM daily_indicators
