-- uses: execute_trades, stale_order_cancels
SELECT account_id, '2024-07-01T13:00:00' AS run_time, cash, portfolio_value,
       count(symbol) AS n_decisions, count(*) FILTER (trade_signal = 'BUY') AS n_buy_signals,
       count(*) FILTER (action_type = 'BUY') AS n_buys, count(*) FILTER (action_type = 'SELL') AS n_sells,
       count(*) FILTER (action_type = 'HOLD') AS n_holds, count(*) FILTER (action_type = 'SKIP') AS n_skips,
       (SELECT count(*) FROM stale_order_cancels WHERE account_id = accounts.account_id) AS n_cancels,
       (SELECT count(DISTINCT run_id) + 1 FROM run_log WHERE account_id = accounts.account_id) AS n_logged_runs
FROM accounts LEFT JOIN execute_trades USING (account_id)
WHERE regexp_full_match(cash, '-?[0-9]+(\.[0-9]+)?')
  AND account_id NOT IN (SELECT account_id FROM run_log WHERE run_time LIKE '2024-07-01%')
GROUP BY accounts.account_id, cash, portfolio_value
