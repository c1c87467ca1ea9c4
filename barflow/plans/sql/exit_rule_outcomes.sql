-- uses: dated_runs, parse_logged_actions
SELECT date_trunc('month', run_date)::DATE AS month_start, reason, count(*) AS n_sales, avg(pnl_pct) AS mean_pnl_pct,
       if(reason = 'stop_loss', -2 - avg(pnl_pct), avg(pnl_pct) - 5) AS mean_overshoot_pct,
       if(reason = 'stop_loss', -2 - min(pnl_pct), max(pnl_pct) - 5) AS max_overshoot_pct
FROM parse_logged_actions JOIN dated_runs USING (run_id)
WHERE action_type = 'SELL' AND reason IN ('stop_loss', 'take_profit')
GROUP BY month_start, reason
