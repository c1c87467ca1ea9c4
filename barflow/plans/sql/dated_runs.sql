SELECT * FROM (
    SELECT DISTINCT ON (run_id) *,
           try_cast(regexp_extract(run_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS run_date,
           try_cast(regexp_extract(portfolio_value, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS worth
    FROM run_log
) WHERE run_date IS NOT NULL
