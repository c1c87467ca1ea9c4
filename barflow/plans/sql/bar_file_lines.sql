-- uses: bar_file_layouts
WITH numbered AS (
    SELECT file_id, symbol, fetched_at, names, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM bar_file_layouts WHERE has_header
), split AS (
    SELECT *, string_split(line, ',') AS fields,
           [try_cast(regexp_extract(field, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) FOR field IN fields[2:]] AS numbers
    FROM numbered
)
SELECT file_id, symbol, fetched_at, line_no, line,
       try_cast(regexp_extract(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS bar_date,
       numbers[list_position(names, 'open')] AS open_price,
       numbers[list_position(names, 'high')] AS high_price,
       numbers[list_position(names, 'low')] AS low_price,
       numbers[list_position(names, 'close')] AS close_price,
       numbers[list_position(names, 'volume')] AS volume,
       CASE WHEN len(fields) != len(names) + 1 THEN 'field_count'
            WHEN bar_date IS NULL THEN 'bad_date'
            WHEN (open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0) IS NOT TRUE
                THEN 'bad_price'
            WHEN (volume >= 0 AND volume = floor(volume)) IS NOT TRUE THEN 'bad_volume' END AS reason,
       bar_date >= DATE '2018-01-01' AND bar_date < fetched_at::DATE AS in_range
FROM split
WHERE line_no > 1 AND line != '' AND fields[1] NOT IN ('Ticker', 'Date')
