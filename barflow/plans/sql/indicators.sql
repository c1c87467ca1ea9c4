-- Every indicator over the relation "series", whose bars run by "bar_no" and happen at "bar_time".
-- Exponential averages stop after 1000 bars, where the slowest weight is down to 1e-33.
WITH steps AS (
    SELECT *, lag(close_price) OVER w AS previous, lead(close_price) OVER w / close_price - 1 AS next_return,
           close_price / previous - 1 AS return_cc
    FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_no)
), windows AS (
    SELECT *,
           CASE WHEN bar_no >= 10 THEN avg(close_price) OVER w10 END AS ma_10,
           CASE WHEN bar_no >= 50 THEN avg(close_price) OVER w50 END AS ma_50,
           CASE WHEN bar_no >= 10 THEN avg(volume) OVER w10 END AS volume_ma_10,
           CASE WHEN bar_no >= 50 THEN avg(volume) OVER w50 END AS volume_ma_50,
           CASE WHEN bar_no <= 10 THEN NULL WHEN min(return_cc) OVER w10 = max(return_cc) OVER w10 THEN 0
                ELSE stddev_samp(return_cc) OVER w10 END AS volatility_10,
           CASE WHEN bar_no <= 50 THEN NULL WHEN min(return_cc) OVER w50 = max(return_cc) OVER w50 THEN 0
                ELSE stddev_samp(return_cc) OVER w50 END AS volatility_50,
           CASE WHEN bar_no >= 10 THEN avg(sqrt(ln(high_price / low_price) ** 2 / (4 * ln(2)))) OVER w10
           END AS parkinson_vol,
           CASE WHEN bar_no >= 14 THEN avg(if(close_price > previous, close_price - previous, 0)) OVER w14
           END AS avg_gain,
           CASE WHEN bar_no >= 14 THEN avg(if(close_price < previous, previous - close_price, 0)) OVER w14
           END AS avg_loss,
           list_reduce(list(close_price) OVER past, lambda total, x: total * 11 / 13 + x)
               * (2 / 13) / (1 - (11 / 13) ** bar_no) AS ema_12,
           list_reduce(list(close_price) OVER past, lambda total, x: total * 25 / 27 + x)
               * (2 / 27) / (1 - (25 / 27) ** bar_no) AS ema_26
    FROM steps
    WINDOW w10 AS (PARTITION BY symbol ORDER BY bar_no ROWS 9 PRECEDING),
           w14 AS (PARTITION BY symbol ORDER BY bar_no ROWS 13 PRECEDING),
           w50 AS (PARTITION BY symbol ORDER BY bar_no ROWS 49 PRECEDING),
           past AS (PARTITION BY symbol ORDER BY bar_no ROWS 1000 PRECEDING)
)
SELECT *,
       (close_price - open_price) / open_price AS return_oc,
       (open_price - previous) / previous AS overnight_gap,
       (high_price - previous) / previous AS upside,
       (low_price - previous) / previous AS downside,
       (close_price - ma_10) / ma_10 AS price_vs_ma10,
       (close_price - ma_50) / ma_50 AS price_vs_ma50,
       (ma_10 - ma_50) / ma_50 AS ma_diff,
       ma_10 / lag(ma_10, 5) OVER w - 1 AS ma_10_slope,
       ma_50 / lag(ma_50, 5) OVER w - 1 AS ma_50_slope,
       volatility_10 / nullif(volatility_50, 0) AS vol_ratio,
       volatility_10 * sqrt(252) AS volatility_annual,
       volatility_10 / nullif(lag(volatility_10, 5) OVER w, 0) - 1 AS vol_change,
       (high_price - low_price) / close_price AS intraday_range,
       (close_price - low_price) / nullif(high_price - low_price, 0) AS close_position,
       100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi,
       ema_12 - ema_26 AS macd,
       list_reduce(list(ema_12 - ema_26) OVER past, lambda total, x: total * 4 / 5 + x)
           * (1 / 5) / (1 - (4 / 5) ** bar_no) AS macd_signal,
       macd - macd_signal AS macd_hist,
       macd / close_price AS macd_norm,
       macd_signal / close_price AS macd_signal_norm,
       macd_hist / close_price AS macd_hist_norm,
       volume / nullif(volume_ma_10, 0) AS volume_ratio,
       volume_ma_10 / nullif(volume_ma_50, 0) AS volume_trend,
       return_cc * volume_ratio AS price_volume,
       (isodow(bar_time) - 1)::INT AS day_of_week,
       if(next_return > 0.002::DOUBLE, 1, 0) AS target
FROM windows
WINDOW w AS (PARTITION BY symbol ORDER BY bar_no), past AS (PARTITION BY symbol ORDER BY bar_no ROWS 1000 PRECEDING)
