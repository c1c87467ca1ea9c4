-- uses: clean_bar_history
SELECT *, bar_date AS bar_time, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS bar_no
FROM (SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) - 1)::INT AS bars_behind
      FROM clean_bar_history QUALIFY bars_behind < 120)
