-- uses: feature_values, temporal_split
SELECT symbol, feature,
       avg(x) FILTER (split_name = 'train') AS train_mean, stddev_samp(x) FILTER (split_name = 'train') AS train_std,
       avg(x) FILTER (split_name = 'test') AS test_mean, stddev_samp(x) FILTER (split_name = 'test') AS test_std,
       CASE WHEN train_std >= 1e-12 THEN (test_mean - train_mean) / train_std END AS mean_shift,
       CASE WHEN train_std >= 1e-12 THEN test_std / train_std END AS std_ratio
FROM feature_values JOIN temporal_split USING (symbol, bar_date)
WHERE feature != 'target' GROUP BY symbol, feature
HAVING count(*) FILTER (split_name = 'train') >= 2 AND count(*) FILTER (split_name = 'test') >= 2
