-- uses: score_outcomes
WITH classes AS (
    SELECT symbol, algo, if(class_no = 1, 'UP', 'DOWN') AS report_line,
           coalesce(avg(is_correct::INT) FILTER (prediction = class_no), 0) AS precision_score,
           coalesce(avg(is_correct::INT) FILTER (target = class_no), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (target = class_no) AS support, avg(is_correct::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class_no FROM score_outcomes) GROUP BY symbol, algo, class_no
)
SELECT * FROM classes
UNION ALL
SELECT symbol, algo, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT, any_value(accuracy)
FROM classes GROUP BY symbol, algo
UNION ALL
SELECT symbol, algo, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT, any_value(accuracy)
FROM classes GROUP BY symbol, algo
