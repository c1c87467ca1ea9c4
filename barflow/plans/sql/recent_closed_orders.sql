SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY submitted_at DESC, order_id))::INT AS recency,
       order_id, submitted_at::DATE AS order_date, upper(side) AS side, symbol, qty,
       nullif(try_cast(regexp_extract(filled_avg_price, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE), 0) AS fill_price,
       fill_price IS NULL AS price_pending, order_status
FROM broker_orders WHERE order_status IN ('filled', 'canceled', 'expired', 'rejected') QUALIFY recency <= 20
