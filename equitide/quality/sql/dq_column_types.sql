-- uses: csv_files, csv_cells
WITH expected AS (
    SELECT file_path, header, len(lines) AS total_count,
           unnest(['security_id', 'price_date', 'open', 'high', 'low', 'close', 'volume']) AS column_name
    FROM csv_files WHERE feed = 'prices'),
found AS (
    SELECT file_path, name AS column_name, count(*) - count(text) AS empty,
           count(text) FILTER (CASE name WHEN 'security_id' THEN false
                                         WHEN 'price_date' THEN day IS NULL
                                         WHEN 'volume' THEN whole IS NULL
                                         ELSE try_cast(number AS DECIMAL(18, 4)) IS NULL END) AS unparsable
    FROM csv_cells GROUP BY file_path, name)
SELECT file_path, column_name, total_count, coalesce(empty, 0) AS empty_count,
       coalesce(unparsable, 0) AS mismatch_count,
       CASE WHEN NOT list_contains(header, column_name) THEN 'MISSING'
            WHEN unparsable > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM expected LEFT JOIN found USING (file_path, column_name)
