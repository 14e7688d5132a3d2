-- The latest publication of each period.
SELECT * FROM quarterly_financials
QUALIFY row_number() OVER (
    PARTITION BY security_id, reporting_period_end ORDER BY publication_date DESC, row_id DESC) = 1
