-- uses: final_scores, next_bar_labels
SELECT symbol, bar_date, algo, prediction, p_up, next_return, target, prediction = target AS is_correct
FROM final_scores JOIN next_bar_labels USING (symbol, bar_date) WHERE next_return IS NOT NULL
