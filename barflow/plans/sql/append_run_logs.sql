-- uses: ingest_run_logs
SELECT account_id, run_time, origin, run_id, file_id, cash, portfolio_value, n_trades
FROM (SELECT account_id, run_time, 'stored' AS origin, run_id, coalesce(len(trades), 0) AS n_trades,
             try_cast(regexp_extract(cash, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS cash,
             try_cast(regexp_extract(portfolio_value, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS portfolio_value
      FROM run_log
      UNION ALL BY NAME
      SELECT *, 'appended' AS origin FROM ingest_run_logs WHERE run_time IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY account_id, run_time ORDER BY run_id NULLS LAST, file_id, entry_no) = 1
