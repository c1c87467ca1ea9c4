-- uses: clean_bar_history, latest_trade_prices
WITH newest_scores AS (
    SELECT * FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC, scored_at DESC, score_id DESC) = 1
), known AS (
    SELECT symbol, count(DISTINCT account_id) AS n_accounts,
           (SELECT count(*) FROM clean_bar_history WHERE symbol = watchlists.symbol) AS n_bars,
           (SELECT max(bar_date) FROM clean_bar_history WHERE symbol = watchlists.symbol) AS last_bar_date,
           (SELECT bar_date FROM newest_scores
            WHERE symbol = watchlists.symbol AND prediction IN (0, 1)
              AND isfinite(p_up) AND p_up BETWEEN 0 AND 1) AS score_date,
           symbol IN (SELECT symbol FROM latest_trade_prices WHERE usable) AS has_price
    FROM watchlists GROUP BY symbol
)
SELECT *, CASE WHEN n_bars = 0 THEN 'no_bars' WHEN n_bars < 55 THEN 'short_history'
               WHEN score_date IS NULL THEN 'no_score' WHEN score_date < last_bar_date THEN 'stale_score'
               WHEN NOT has_price THEN 'no_price' ELSE 'ok' END AS finding
FROM known
