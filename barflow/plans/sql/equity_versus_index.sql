-- uses: dated_runs, index_closes
SELECT account_id, run_date, equity, close_price AS index_close,
       (equity / first(equity) OVER w - 1) * 100 AS account_return_pct,
       (close_price / first(close_price) OVER w - 1) * 100 AS index_return_pct,
       account_return_pct - index_return_pct AS excess_pct
FROM (SELECT account_id, run_date, last(worth ORDER BY run_time, run_id) AS equity
      FROM dated_runs WHERE worth > 0 GROUP BY ALL)
ASOF LEFT JOIN index_closes ON run_date >= bar_date
WINDOW w AS (PARTITION BY account_id ORDER BY run_date)
