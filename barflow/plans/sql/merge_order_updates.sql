SELECT * EXCLUDE (update_id),
       CASE WHEN update_id IS NULL THEN 'unchanged'
            WHEN order_id IN (SELECT order_id FROM broker_orders) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (SELECT * FROM broker_orders UNION ALL BY NAME SELECT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC NULLS LAST) = 1
