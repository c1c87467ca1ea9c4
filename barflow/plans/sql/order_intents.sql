-- uses: execute_trades
SELECT account_id, symbol, DATE '2024-07-01' AS run_date,
       (row_number() OVER (PARTITION BY account_id ORDER BY list_rank))::INT AS send_no,
       lower(action_type) AS side, qty, 'market' AS order_type, 'gtc' AS time_in_force
FROM execute_trades WHERE action_type IN ('BUY', 'SELL')
