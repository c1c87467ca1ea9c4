-- uses: feature_values
SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS n_rows,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM feature_values AS a JOIN feature_values AS b USING (symbol, bar_date)
WHERE a.feature < b.feature
GROUP BY a.feature, b.feature
