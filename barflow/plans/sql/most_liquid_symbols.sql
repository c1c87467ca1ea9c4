-- uses: clean_bar_history
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY dollar_volume DESC, symbol))::INT AS liquidity_rank,
       symbol, dollar_volume, n_bars,
       dollar_volume / nullif(sum(dollar_volume) OVER (PARTITION BY month_start), 0) AS market_share
FROM (SELECT date_trunc('month', bar_date)::DATE AS month_start, symbol,
             list_sum(list_sort(list(close_price * volume))) AS dollar_volume, count(*) AS n_bars
      FROM clean_bar_history GROUP BY ALL)
QUALIFY liquidity_rank <= 5
