SELECT symbol, trade_id, traded_at, price, coalesce(isfinite(price) AND price > 0, false) AS usable
FROM market_trades QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY traded_at DESC, trade_id DESC) = 1
