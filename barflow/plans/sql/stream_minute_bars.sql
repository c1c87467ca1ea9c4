-- uses: minute_bars
SELECT * FROM minute_bars
