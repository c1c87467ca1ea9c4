-- uses: return_features
WITH pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(DISTINCT account_id) AS n_accounts
    FROM watchlists AS a JOIN watchlists AS b USING (account_id) WHERE a.symbol < b.symbol GROUP BY ALL
)
SELECT symbol_a, symbol_b, n_accounts, count(*) AS n_days,
       CASE WHEN min(a.return_cc) < max(a.return_cc) AND min(b.return_cc) < max(b.return_cc)
            THEN corr(a.return_cc, b.return_cc) END AS correlation
FROM pairs JOIN return_features AS a ON a.symbol = symbol_a
JOIN return_features AS b ON b.symbol = symbol_b AND b.bar_date = a.bar_date
WHERE a.return_cc IS NOT NULL AND b.return_cc IS NOT NULL
GROUP BY symbol_a, symbol_b, n_accounts HAVING n_days >= 50
