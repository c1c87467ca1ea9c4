-- uses: bar_file_layouts, bar_file_lines
SELECT file_id, file.symbol,
       CASE WHEN coalesce(any_value(csv_text), '') = '' THEN 'empty'
            WHEN NOT any_value(has_header) THEN 'bad_header'
            WHEN count(line_no) = 0 THEN 'no_data'
            WHEN count(reason) > 0 THEN 'damaged' ELSE 'ok' END AS file_status,
       count(line_no) AS n_lines,
       count(reason) AS n_invalid,
       count(*) FILTER (reason IS NULL AND NOT in_range) AS n_out_of_range,
       count(*) FILTER (reason IS NULL AND in_range) AS n_kept,
       min(bar_date) FILTER (reason IS NULL AND in_range) AS first_date,
       max(bar_date) FILTER (reason IS NULL AND in_range) AS last_date
FROM bar_file_layouts AS file LEFT JOIN bar_file_lines USING (file_id)
GROUP BY file_id, file.symbol
