-- uses: final_scores
WITH flagged AS (
    SELECT *, prediction = 1 AND p_up >= 0.60 AS buy, lead(bar_date) OVER w AS next_date,
           row_number() OVER w - row_number() OVER (PARTITION BY symbol, algo, buy ORDER BY bar_date) AS island
    FROM final_scores WINDOW w AS (PARTITION BY symbol, algo ORDER BY bar_date)
)
SELECT symbol, algo, min(bar_date) AS start_date, max(bar_date) AS end_date, count(*) AS n_scores,
       max(p_up) AS peak_p_up, last(next_date ORDER BY bar_date) AS exit_date
FROM flagged WHERE buy GROUP BY symbol, algo, island
