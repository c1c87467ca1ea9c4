-- uses: clean_bar_history
SELECT *, bar_date AS bar_time, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS bar_no
FROM clean_bar_history
