-- uses: watchlist_signals, latest_trade_prices
SELECT account_id, symbol, list_rank, trade_signal, confidence,
       try_cast(regexp_extract(cash, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS funds,
       CASE WHEN confidence >= 0.70 THEN 0.10 WHEN confidence >= 0.65 THEN 0.07 ELSE 0.05 END::DOUBLE AS portion,
       if(price IS NULL OR isnan(price), 0, price) AS quoted
FROM watchlist_signals JOIN accounts USING (account_id) LEFT JOIN latest_trade_prices USING (symbol)
WHERE funds IS NOT NULL
