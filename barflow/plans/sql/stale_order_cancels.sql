-- uses: watchlist_signals
SELECT order_id, account_id, symbol, submitted_at, if(trade_signal = 'HOLD', 'hold_signal', 'not_watched') AS reason
FROM broker_orders LEFT JOIN watchlist_signals USING (account_id, symbol)
WHERE order_status NOT IN ('filled', 'canceled', 'expired', 'rejected') AND side = 'buy'
  AND trade_signal IS DISTINCT FROM 'BUY'
