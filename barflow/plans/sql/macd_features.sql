-- uses: daily_indicators
SELECT symbol, bar_date, ema_12, ema_26, macd, macd_signal, macd_hist, macd_norm, macd_signal_norm, macd_hist_norm
FROM daily_indicators
