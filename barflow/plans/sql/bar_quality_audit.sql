-- uses: clean_bar_history
WITH raw AS (
    SELECT symbol, count(*) AS n_rows, count(DISTINCT (bar_date, fetched_at)) AS n_versions,
           count(DISTINCT bar_date) AS n_days
    FROM daily_bars GROUP BY symbol
), newest AS (
    SELECT * FROM daily_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC) = 1
), missing AS (
    SELECT symbol, count(*) FILTER (volume IS NULL OR (
               isnan(open_price) OR isnan(high_price) OR isnan(low_price) OR isnan(close_price)) IS NOT FALSE
           ) AS n_missing
    FROM newest GROUP BY symbol
), clean AS (
    SELECT symbol, count(bar_date) AS n_clean, count(*) FILTER (high_price = low_price) AS n_flat,
           count(*) FILTER (open_price NOT BETWEEN low_price AND high_price
                            OR close_price NOT BETWEEN low_price AND high_price) AS n_inconsistent
    FROM raw LEFT JOIN clean_bar_history USING (symbol) GROUP BY symbol
)
SELECT symbol, n_rows, n_rows - n_versions AS n_repeats, n_versions - n_days AS n_superseded, n_missing,
       n_days - n_missing - n_clean AS n_out_of_range, n_clean, n_flat, n_inconsistent,
       n_clean >= 55 AS long_enough
FROM raw JOIN missing USING (symbol) JOIN clean USING (symbol)
