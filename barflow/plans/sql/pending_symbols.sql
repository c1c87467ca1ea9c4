-- uses: stale_order_cancels
SELECT account_id, symbol, count(*) AS n_orders, count(*) FILTER (side = 'buy') AS n_buys,
       count(*) FILTER (side = 'sell') AS n_sells, min(submitted_at) AS oldest_submitted_at
FROM broker_orders ANTI JOIN stale_order_cancels USING (order_id)
WHERE order_status NOT IN ('filled', 'canceled', 'expired', 'rejected') GROUP BY ALL
