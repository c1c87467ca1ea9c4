WITH documents AS (
    SELECT file_id, account_id, CASE WHEN json_valid(json_text) THEN json_text ELSE 'null' END::JSON AS document
    FROM log_files
), entries AS (
    SELECT file_id, account_id, unnest(document -> '$[*]') AS entry,
           generate_subscripts(document -> '$[*]', 1)::INT AS entry_no
    FROM documents
    WHERE json_type(document) = 'ARRAY' AND list_distinct(json_type(document, '$[*]')) = ['OBJECT']
)
SELECT file_id, entry_no, account_id,
       CASE WHEN json_type(entry, '$.run_time') = 'VARCHAR' THEN entry ->> 'run_time' END AS run_time,
       try_cast(regexp_extract(entry ->> 'cash', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS cash,
       try_cast(regexp_extract(entry ->> 'portfolio_value', '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS portfolio_value,
       len(entry ->> '$.signals.*') AS n_signals,
       len([it FOR it IN (entry ->> '$.signals.*') IF it = 'BUY']) AS n_buy_signals,
       len(entry -> '$.trades[*]') AS n_trades,
       len([it FOR it IN (entry ->> '$.trades[*].action') IF regexp_matches(it, '^(BUY|SELL)')]) AS n_orders
FROM entries
