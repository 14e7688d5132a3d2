-- The last correction of each filing.
SELECT * FROM quarterly_financials
QUALIFY row_number() OVER (
    PARTITION BY security_id, reporting_period_end, publication_date ORDER BY row_id DESC) = 1
