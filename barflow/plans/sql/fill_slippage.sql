-- uses: good_trades
WITH fills AS (
    SELECT *, try_cast(regexp_extract(filled_avg_price, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS fill_price
    FROM broker_orders WHERE side IN ('buy', 'sell') AND fill_price > 0
), quotes AS (
    SELECT * FROM good_trades QUALIFY trade_id = max(trade_id) OVER (PARTITION BY symbol, traded_at)
)
SELECT order_id, account_id, fills.symbol, side, fill_price, trade_id, price AS market_price,
       (epoch_us(submitted_at) - epoch_us(traded_at)) / 1e6 AS quote_age_seconds,
       (fill_price / price - 1) * 10000 * if(side = 'buy', 1, -1) AS slippage_bps
FROM fills ASOF LEFT JOIN quotes ON fills.symbol = quotes.symbol AND submitted_at >= traded_at
