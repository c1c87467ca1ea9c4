-- uses: daily_series AS series, complete_bars
SELECT * RENAME (bar_time AS bar_date) FROM complete_bars
