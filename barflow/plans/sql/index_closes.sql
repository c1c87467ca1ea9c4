SELECT bar_date, close_price
FROM (SELECT * FROM index_bars QUALIFY row_number() OVER (PARTITION BY bar_date ORDER BY fetched_at DESC) = 1)
WHERE isfinite(close_price) AND close_price > 0
