-- uses: minute_series AS series, complete_bars
SELECT * RENAME (bar_time AS bar_start) FROM complete_bars
