-- uses: account_summary, risk_metrics, index_closes
SELECT account_id, first_run_date, arg_min(close_price, bar_date) AS index_start,
       arg_max(close_price, bar_date) AS index_end, (index_end - index_start) / index_start * 100 AS index_return_pct,
       total_return_pct,
       CASE total_return_pct > index_return_pct WHEN true THEN 'BEATING' WHEN false THEN 'UNDERPERFORMING'
       END AS verdict
FROM account_summary JOIN risk_metrics USING (account_id)
LEFT JOIN index_closes ON bar_date >= first_run_date AND bar_date < DATE '2024-07-01'
GROUP BY account_id, first_run_date, total_return_pct
