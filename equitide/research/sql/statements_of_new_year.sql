-- The statements as they were known on 1 January 2024.
SELECT * FROM quarterly_financials
WHERE publication_date <= DATE '2024-01-01' AND reporting_period_end <= DATE '2024-01-01'
QUALIFY row_number() OVER (
    PARTITION BY security_id, reporting_period_end ORDER BY publication_date DESC, row_id DESC) = 1
