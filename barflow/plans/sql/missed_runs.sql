-- uses: dated_runs
SELECT account_id, run_before, run_after, min(market_day) AS first_missing, max(market_day) AS last_missing,
       count(*) AS n_missing
FROM (SELECT account_id, run_date AS run_before,
             lead(run_date) OVER (PARTITION BY account_id ORDER BY run_date) AS run_after
      FROM dated_runs)
JOIN (SELECT DISTINCT bar_date AS market_day FROM index_bars)
  ON market_day > run_before AND market_day < coalesce(run_after, DATE '2024-07-01')
GROUP BY ALL
