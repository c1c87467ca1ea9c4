-- uses: good_trades
SELECT *, price AS open_price, price AS high_price, price AS low_price, price AS close_price, shares AS volume,
       traded_at AS bar_time, row_number() OVER (PARTITION BY symbol ORDER BY traded_at, trade_id) AS bar_no
FROM good_trades
