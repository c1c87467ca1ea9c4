-- uses: build_feature_table
SELECT *, CASE WHEN split_name = 'train' THEN count(*) OVER side / (
              count(DISTINCT target) OVER side * count(*) OVER (PARTITION BY symbol, split_name, target))
          END AS class_weight
FROM (SELECT symbol, bar_date, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) - 1 AS row_no,
             if(row_no < count(*) OVER (PARTITION BY symbol) * 4 // 5, 'train', 'test') AS split_name, target
      FROM build_feature_table)
WINDOW side AS (PARTITION BY symbol, split_name)
