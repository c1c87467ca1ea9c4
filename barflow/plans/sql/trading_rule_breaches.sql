-- uses: dated_runs
SELECT run_id, 'weekend' AS breach, account_id, run_date FROM dated_runs WHERE isodow(run_date) >= 6
UNION ALL
SELECT run_id, 'repeat_run', account_id, run_date FROM dated_runs
QUALIFY row_number() OVER (PARTITION BY account_id, run_date ORDER BY run_time, run_id) > 1
UNION ALL
SELECT run_id, 'low_confidence', account_id, run_date FROM dated_runs
WHERE len([it FOR it IN trades IF it.action_text LIKE 'BUY%' AND it.confidence < 0.60]) > 0
UNION ALL
SELECT run_id, 'negative_cash', account_id, run_date FROM dated_runs
WHERE try_cast(regexp_extract(cash, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) < 0
