SELECT symbol, bar_date, algo, prediction, p_up
FROM (SELECT * FROM model_scores
      QUALIFY row_number() OVER (PARTITION BY symbol, bar_date, algo ORDER BY scored_at DESC, score_id DESC) = 1)
WHERE prediction IN (0, 1) AND isfinite(p_up) AND p_up BETWEEN 0 AND 1
