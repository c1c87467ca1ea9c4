-- uses: bar_file_lines, bar_file_audit
SELECT file_id, symbol, line_no::INT AS line_no, line, reason FROM bar_file_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, symbol, NULL, NULL, file_status FROM bar_file_audit WHERE n_lines = 0
