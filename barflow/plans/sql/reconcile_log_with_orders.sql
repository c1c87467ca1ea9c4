-- uses: dated_runs
WITH logged AS (
    SELECT account_id, run_date AS trade_date, entry.ticker AS symbol,
           if(entry.action_text LIKE 'BUY%', 'buy', 'sell') AS side, count(*) AS n
    FROM (SELECT *, unnest(trades) AS entry FROM dated_runs)
    WHERE entry.ticker IS NOT NULL AND regexp_matches(entry.action_text, '^(BUY|SELL)') GROUP BY ALL
), sent AS (
    SELECT account_id, submitted_at::DATE AS trade_date, symbol, side, count(*) AS n FROM broker_orders GROUP BY ALL
)
SELECT account_id, trade_date, symbol, side, coalesce(logged.n, 0) AS n_logged, coalesce(sent.n, 0) AS n_broker,
       if(n_logged > n_broker, 'missing_at_broker', 'not_logged') AS finding
FROM logged FULL JOIN sent USING (account_id, trade_date, symbol, side) WHERE n_logged != n_broker
