-- uses: csv_cells
SELECT max(text) FILTER (name = 'security_id') AS security_id,
       max(text) FILTER (name = 'action_type') AS action_type,
       max(day) FILTER (name = 'ex_date') AS ex_date,
       max(day) FILTER (name = 'record_date') AS record_date,
       max(day) FILTER (name = 'payment_date') AS payment_date,
       try_cast(max(number) FILTER (name = 'adjustment_factor') AS DECIMAL(18, 10)) AS adjustment_factor,
       max(text) FILTER (name = 'details') AS details,
       file_path AS source_file
FROM csv_cells WHERE feed = 'corporate_actions'
GROUP BY file_path, line_number
