-- uses: minute_bars
SELECT *, bar_start AS bar_time, row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS bar_no
FROM minute_bars
