-- uses: recent_series AS series, complete_bars
SELECT symbol, bar_date, bars_behind, complete_bars.* EXCLUDE (
           symbol, bar_time, open_price, high_price, low_price, volume,
           ma_10, ma_50, volume_ma_10, volume_ma_50, target)
FROM complete_bars JOIN series USING (symbol, bar_time)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) = 1
