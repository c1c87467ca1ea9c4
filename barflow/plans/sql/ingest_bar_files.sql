-- uses: bar_file_lines
SELECT symbol, bar_date, open_price, high_price, low_price, close_price, volume::BIGINT AS volume,
       file_id, fetched_at
FROM bar_file_lines WHERE reason IS NULL AND in_range
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
