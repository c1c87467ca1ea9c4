-- uses: daily_indicators
SELECT symbol, bar_date, direction, ma_10, ma_50,
       bar_no - lag(bar_no) OVER (PARTITION BY symbol ORDER BY bar_date) AS bars_since_previous
FROM (SELECT *, if(ma_diff > 0, 'up', 'down') AS direction FROM daily_indicators WHERE abs(ma_diff) > 1e-9
      QUALIFY direction != lag(direction) OVER (PARTITION BY symbol ORDER BY bar_date))
