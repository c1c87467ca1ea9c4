-- uses: clean_bar_history, ingest_bar_files
WITH versions AS (
    SELECT *, true AS is_stored FROM clean_bar_history
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_id), false AS is_stored FROM ingest_bar_files
)
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'kept'
            WHEN count(*) OVER bar = 1 THEN 'inserted'
            WHEN count(DISTINCT (open_price, high_price, low_price, close_price, volume)) OVER bar = 2
                THEN 'revised'
            ELSE 'confirmed' END AS outcome
FROM versions
WINDOW bar AS (PARTITION BY symbol, bar_date)
QUALIFY row_number() OVER (bar ORDER BY fetched_at DESC, is_stored DESC) = 1
