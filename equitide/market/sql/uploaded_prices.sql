-- uses: csv_cells
-- The rows of all price files.
SELECT file_path, received_at, line_number,
       max(text) FILTER (name = 'security_id') AS security_id,
       max(day) FILTER (name = 'price_date') AS price_date,
       try_cast(max(number) FILTER (name = 'open') AS DECIMAL(18, 4)) AS open_price,
       try_cast(max(number) FILTER (name = 'high') AS DECIMAL(18, 4)) AS high_price,
       try_cast(max(number) FILTER (name = 'low') AS DECIMAL(18, 4)) AS low_price,
       try_cast(max(number) FILTER (name = 'close') AS DECIMAL(18, 4)) AS close_price,
       max(whole) FILTER (name = 'volume') AS volume
FROM csv_cells WHERE feed = 'prices'
GROUP BY ALL
