WITH filled AS (
    SELECT account_id, symbol, sum(CASE side WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 END
               * try_cast(regexp_extract(filled_qty, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)) AS net
    FROM broker_orders GROUP BY ALL
)
SELECT account_id, symbol, coalesce(net, 0) AS filled_net,
       if(opened_at IS NULL, 0, try_cast(regexp_extract(qty, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)) AS held_qty,
       held_qty - filled_net AS difference,
       CASE WHEN held_qty IS NULL THEN 'unreadable' WHEN opened_at IS NULL THEN 'no_position'
            ELSE 'qty_differs' END AS finding
FROM filled FULL JOIN open_positions USING (account_id, symbol)
WHERE difference IS NULL OR abs(difference) > 0.000001
