-- uses: account_summary, trade_action_counts, risk_metrics, benchmark_comparison
SELECT account_id, cash, portfolio_value, account_summary.total_return_pct, n_positions,
       trade_action_counts.n_runs, n_buys, n_sells, n_skips,
       peak_value, lowest_value, drawdown_pct, risk_metrics.first_run_date, latest_run_date, index_return_pct, verdict
FROM account_summary JOIN trade_action_counts USING (account_id)
LEFT JOIN risk_metrics USING (account_id) LEFT JOIN benchmark_comparison USING (account_id)
