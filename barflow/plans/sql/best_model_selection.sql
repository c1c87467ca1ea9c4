-- uses: score_outcomes
SELECT symbol, count(*) AS n_days, avg(rf.is_correct::INT) AS rf_accuracy, avg(gb.is_correct::INT) AS gb_accuracy,
       if(gb_accuracy > rf_accuracy, 'gb', 'rf') AS best_algo, greatest(rf_accuracy, gb_accuracy) AS best_accuracy
FROM score_outcomes AS rf JOIN score_outcomes AS gb USING (symbol, bar_date)
WHERE rf.algo = 'rf' AND gb.algo = 'gb' GROUP BY symbol
