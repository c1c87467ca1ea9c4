-- uses: clean_bar_history
SELECT symbol, bar_before, bar_after, min(market_day) AS first_missing, max(market_day) AS last_missing,
       count(*) AS n_missing
FROM (SELECT symbol, bar_date AS bar_before, lead(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS bar_after
      FROM clean_bar_history)
JOIN (SELECT DISTINCT bar_date AS market_day FROM index_bars) ON market_day > bar_before AND market_day < bar_after
GROUP BY ALL
