-- uses: dated_runs
SELECT account_id, count(*) AS n_runs,
       coalesce(sum(len([it FOR it IN trades IF it.action_text LIKE 'BUY%'])), 0)::BIGINT AS n_buys,
       coalesce(sum(len([it FOR it IN trades IF it.action_text LIKE 'SELL%'])), 0)::BIGINT AS n_sells,
       coalesce(sum(len([it FOR it IN trades IF it.action_text LIKE 'SKIP%'])), 0)::BIGINT AS n_skips,
       max(run_time) AS latest_run_time, last(coalesce(worth, 0) ORDER BY run_time, run_id) AS latest_value,
       max(coalesce(worth, 0)) AS peak_value, min(coalesce(worth, 0)) AS lowest_value,
       CASE WHEN n_runs > 1 THEN (lowest_value - peak_value) / nullif(peak_value, 0) * 100 END AS drawdown_pct
FROM dated_runs GROUP BY account_id
