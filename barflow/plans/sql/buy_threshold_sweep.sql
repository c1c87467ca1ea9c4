-- uses: score_outcomes
WITH tried AS (
    SELECT *, prediction = 1 AND p_up >= threshold_pct / 100 AS buy
    FROM (SELECT *, unnest(range(50, 91))::INT AS threshold_pct FROM score_outcomes)
)
SELECT algo, threshold_pct, count(*) FILTER (buy) AS n_buys, count(*) FILTER (buy AND target = 1) AS n_hits,
       n_hits / nullif(n_buys, 0) AS hit_rate, n_hits / nullif(sum(target), 0) AS recall_score,
       avg(next_return) FILTER (buy) AS mean_next_return
FROM tried GROUP BY algo, threshold_pct
