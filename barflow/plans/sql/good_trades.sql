SELECT DISTINCT trade_id, symbol, traded_at, price, shares
FROM market_trades WHERE isfinite(price) AND price > 0 AND shares > 0
