-- uses: equity_curve
SELECT account_id, count(*) AS n_runs, max(equity) AS peak_value, min(equity) AS lowest_value,
       (lowest_value - peak_value) / nullif(peak_value, 0) * 100 AS drawdown_pct,
       min(run_date) AS first_run_date, max(run_date) AS latest_run_date
FROM equity_curve GROUP BY account_id HAVING n_runs >= 2
