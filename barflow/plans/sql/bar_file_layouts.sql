SELECT file_id, regexp_replace(file_name, '\.csv$', '') AS symbol, fetched_at, csv_text,
       regexp_split_to_array(csv_text, '\r?\n') AS lines,
       string_split(lower(lines[1]), ',')[2:] AS names,
       coalesce(list_has_all(names, ['open', 'high', 'low', 'close', 'volume']), false) AS has_header
FROM bar_files
