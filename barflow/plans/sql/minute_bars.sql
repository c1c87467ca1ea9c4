-- uses: good_trades
SELECT symbol, date_trunc('minute', traded_at) AS bar_start,
       first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY traded_at, trade_id) AS close_price, sum(shares)::BIGINT AS volume,
       count(*) AS n_trades, sum(price * shares) / sum(shares) AS vwap
FROM good_trades GROUP BY ALL
