-- uses: score_outcomes
WITH monthly AS (
    SELECT *, date_trunc('month', bar_date)::DATE AS month_start FROM score_outcomes
), pairs AS (
    SELECT algo, month_start, avg((sign(rise.p_up - fall.p_up) + 1) / 2) AS auc
    FROM monthly AS rise JOIN monthly AS fall USING (algo, month_start)
    WHERE rise.target = 1 AND fall.target = 0 GROUP BY ALL
)
SELECT algo, month_start, count(*) AS n_scores, avg(target) AS up_rate, avg(is_correct::INT) AS accuracy,
       avg((p_up - target) ** 2) AS brier, any_value(auc) AS auc
FROM monthly LEFT JOIN pairs USING (algo, month_start) GROUP BY algo, month_start
