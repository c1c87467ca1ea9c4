-- uses: clean_bar_history
SELECT * EXCLUDE (fetched_at) FROM clean_bar_history
WHERE bar_date >= DATE '2018-01-01' AND bar_date < DATE '2024-07-01'
