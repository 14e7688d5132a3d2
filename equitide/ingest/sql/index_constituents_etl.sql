-- uses: csv_cells
SELECT max(text) FILTER (name = 'index_name') AS index_name,
       max(text) FILTER (name = 'security_id') AS security_id,
       max(day) FILTER (name = 'effective_date') AS effective_date,
       max(day) FILTER (name = 'exit_date') AS exit_date,
       CASE lower(max(text) FILTER (name = 'is_current')) WHEN 'true' THEN true WHEN 'false' THEN false END
           AS is_current,
       file_path AS source_file
FROM csv_cells WHERE feed = 'index_constituents'
GROUP BY file_path, line_number
