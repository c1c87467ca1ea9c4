-- uses: daily_series AS series, indicators
SELECT * FROM indicators
