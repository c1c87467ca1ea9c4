-- uses: score_outcomes
SELECT algo, CASE WHEN p_up >= 0.70 THEN 10 WHEN p_up >= 0.65 THEN 7 WHEN p_up >= 0.60 THEN 5 ELSE 0 END AS size_pct,
       count(*) AS n_scores, count(DISTINCT symbol) AS n_symbols, avg(p_up) AS mean_p_up, avg(target) AS hit_rate,
       avg(next_return) AS mean_next_return
FROM score_outcomes GROUP BY ALL
