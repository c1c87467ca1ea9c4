SELECT symbol, bar_date, open_price, high_price, low_price, close_price, volume, fetched_at
FROM (SELECT * FROM daily_bars
      QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1)
WHERE isfinite(open_price) AND open_price > 0 AND isfinite(high_price) AND high_price > 0
  AND isfinite(low_price) AND low_price > 0 AND isfinite(close_price) AND close_price > 0 AND volume >= 0
