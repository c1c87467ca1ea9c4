-- Walks each holding fill by fill, then prices every sale by its overlap with every lot.
WITH RECURSIVE fills AS (
    SELECT order_id, account_id, symbol, side,
           try_cast(regexp_extract(filled_qty, '^[0-9]+(\.[0-9]+)?$') AS DECIMAL(30, 12)) AS shares,
           try_cast(regexp_extract(filled_avg_price, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price,
           row_number() OVER (PARTITION BY account_id, symbol ORDER BY submitted_at, order_id) AS turn
    FROM broker_orders WHERE side IN ('buy', 'sell') AND shares > 0 AND price > 0
), walk AS (
    SELECT DISTINCT account_id, symbol, 0::BIGINT AS turn, 0::DECIMAL(30, 12) AS bought,
           0::DECIMAL(30, 12) AS used_before, 0::DECIMAL(30, 12) AS used
    FROM fills
    UNION ALL
    SELECT account_id, symbol, fills.turn, bought + if(side = 'buy', shares, 0), used,
           least(used + if(side = 'sell', shares, 0), bought)
    FROM walk JOIN fills USING (account_id, symbol) WHERE fills.turn = walk.turn + 1
), ledger AS (
    SELECT * FROM fills JOIN walk USING (account_id, symbol, turn)
), costs AS (
    SELECT order_id, sum(taken * lot_price) AS paid, arg_min(lot_id, lot_turn) AS first_buy_order_id
    FROM (SELECT sale.order_id, lot.order_id AS lot_id, lot.turn AS lot_turn, lot.price AS lot_price,
                 least(sale.used, lot.bought) - greatest(sale.used_before, lot.bought - lot.shares) AS taken
          FROM ledger AS sale JOIN ledger AS lot USING (account_id, symbol)
          WHERE sale.side = 'sell' AND lot.side = 'buy')
    WHERE taken > 0 GROUP BY order_id
)
SELECT order_id, account_id, symbol, (used - used_before)::DOUBLE AS matched_qty,
       (shares - used + used_before)::DOUBLE AS unmatched_qty, coalesce(paid, 0) AS cost,
       matched_qty * price AS proceeds, proceeds - coalesce(paid, 0) AS profit, first_buy_order_id
FROM ledger LEFT JOIN costs USING (order_id) WHERE side = 'sell'
