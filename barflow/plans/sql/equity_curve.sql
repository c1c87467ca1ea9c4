-- uses: dated_runs
SELECT run_id, account_id, row_number() OVER (PARTITION BY account_id ORDER BY run_time, run_id) AS run_no, run_date,
       coalesce(worth, 0) AS equity, worth IS NULL AS value_missing, 100000::DOUBLE AS starting_cash
FROM dated_runs
