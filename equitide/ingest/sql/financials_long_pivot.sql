-- uses: csv_cells
WITH metrics AS (
    SELECT max(text) FILTER (name = 'security_id') AS security_id,
           max(day) FILTER (name = 'reporting_period_end') AS reporting_period_end,
           max(day) FILTER (name = 'publication_date') AS publication_date,
           lower(trim(max(text) FILTER (name = 'metric_name'), ' ')) AS metric,
           try_cast(max(number) FILTER (name = 'metric_value') AS DECIMAL(18, 2)) AS amount, received_at
    FROM csv_cells WHERE feed = 'financials_long'
    GROUP BY file_path, received_at, line_number)
SELECT security_id, reporting_period_end, publication_date,
       arg_max(amount, (received_at, amount)) FILTER (metric = 'revenue') AS revenue,
       arg_max(amount, (received_at, amount)) FILTER (metric = 'ebitda') AS ebitda,
       arg_max(amount, (received_at, amount)) FILTER (metric = 'net_income') AS net_income,
       arg_max(amount, (received_at, amount)) FILTER (metric = 'total_assets') AS total_assets,
       arg_max(amount, (received_at, amount)) FILTER (metric = 'total_liabilities') AS total_liabilities,
       arg_max(amount, (received_at, amount)) FILTER (metric = 'total_equity') AS total_equity,
       count(*) FILTER (coalesce(metric, '') NOT IN (
           'revenue', 'ebitda', 'net_income', 'total_assets', 'total_liabilities', 'total_equity'))
           AS unknown_metric_rows
FROM metrics
WHERE security_id IS NOT NULL AND reporting_period_end IS NOT NULL AND publication_date IS NOT NULL
GROUP BY ALL
