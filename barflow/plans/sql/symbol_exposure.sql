-- uses: long_holdings, good_trades
SELECT symbol, count(*) AS n_accounts, sum(qty) AS total_qty, sum(qty * entry_price) AS cost,
       max(qty) / total_qty AS largest_share, last_price, total_qty * last_price AS market_value
FROM long_holdings
LEFT JOIN (SELECT symbol, last(price ORDER BY traded_at, trade_id) AS last_price FROM good_trades GROUP BY symbol)
USING (symbol) GROUP BY symbol, last_price
