-- uses: trade_series AS series, indicators
SELECT trade_id, symbol, traded_at, bar_no AS trade_no, price, ma_50, volatility_50, rsi, ema_12, ema_26,
       macd_hist_norm
FROM indicators
