-- uses: parse_logged_actions
SELECT account_id, (SELECT count(DISTINCT run_id) FROM run_log WHERE account_id = accounts.account_id) AS n_runs,
       count(*) FILTER (action_type = 'BUY') AS n_buys, count(*) FILTER (action_type = 'SELL') AS n_sells,
       count(*) FILTER (action_type = 'SKIP') AS n_skips
FROM accounts LEFT JOIN parse_logged_actions USING (account_id) GROUP BY accounts.account_id
