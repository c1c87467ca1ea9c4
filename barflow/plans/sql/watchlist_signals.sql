SELECT account_id, symbol, list_rank, bar_date AS score_date,
       if(isfinite(p_up) AND p_up BETWEEN 0 AND 1, p_up, 0.5) AS confidence,
       if(prediction = 1 AND confidence >= 0.60, 'BUY', 'HOLD') AS trade_signal
FROM (SELECT account_id, symbol, min(list_rank) AS list_rank FROM watchlists GROUP BY ALL)
LEFT JOIN (SELECT * FROM model_scores
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC, scored_at DESC, score_id DESC) = 1)
USING (symbol)
