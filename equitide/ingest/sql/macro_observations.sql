-- uses: csv_cells, json_elements
-- Every row of the macro uploads of both formats.
SELECT max(text) FILTER (name = 'indicator_name') AS indicator_name,
       max(day) FILTER (name = 'indicator_date') AS indicator_date,
       try_cast(max(number) FILTER (name = 'value') AS DECIMAL(18, 4)) AS indicator_value,
       max(text) FILTER (name = 'source') AS data_source, file_path AS source_file, received_at
FROM csv_cells WHERE feed = 'macro' AND file_path LIKE '%.csv'
GROUP BY file_path, received_at, line_number
UNION ALL
SELECT element ->> '$.indicator.value',
       try_cast(nullif(regexp_extract(element ->> 'date', '^\d{4}$'), '') || '-01-01' AS DATE),
       try_cast((element -> 'value')::TEXT AS DECIMAL(18, 4)), 'GLOBAL_DESK', file_path, received_at
FROM json_elements WHERE feed = 'macro' AND file_path LIKE '%.json'
