-- uses: csv_cells
-- The rows of all statement files.
SELECT file_path, received_at, line_number,
       max(text) FILTER (name = 'security_id') AS security_id,
       max(day) FILTER (name = 'reporting_period_end') AS reporting_period_end,
       max(day) FILTER (name = 'publication_date') AS publication_date,
       try_cast(max(number) FILTER (name = 'revenue') AS DECIMAL(18, 2)) AS revenue,
       try_cast(max(number) FILTER (name = 'ebitda') AS DECIMAL(18, 2)) AS ebitda,
       try_cast(max(number) FILTER (name = 'net_income') AS DECIMAL(18, 2)) AS net_income,
       try_cast(max(number) FILTER (name = 'total_assets') AS DECIMAL(18, 2)) AS total_assets,
       try_cast(max(number) FILTER (name = 'total_liabilities') AS DECIMAL(18, 2)) AS total_liabilities,
       try_cast(max(number) FILTER (name = 'total_equity') AS DECIMAL(18, 2)) AS total_equity
FROM csv_cells WHERE feed = 'financials'
GROUP BY ALL
