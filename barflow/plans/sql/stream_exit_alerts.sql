-- uses: long_holdings, good_trades
SELECT account_id, symbol, trade_id, traded_at, price, price / entry_price - 1 AS pnl,
       if(pnl < 0, 'stop_loss', 'take_profit') AS reason
FROM long_holdings JOIN good_trades USING (symbol)
WHERE traded_at > opened_at AND (pnl <= -0.02 OR pnl >= 0.05)
QUALIFY row_number() OVER (PARTITION BY account_id, symbol ORDER BY traded_at, trade_id) = 1
