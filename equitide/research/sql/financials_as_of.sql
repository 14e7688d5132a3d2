SELECT security_id, reporting_period_end, publication_date, revenue, ebitda, net_income, total_assets, total_equity
FROM quarterly_financials
WHERE publication_date <= DATE '2024-01-15' AND load_timestamp <= TIMESTAMP '2024-01-15 00:00:00'
QUALIFY row_number() OVER (
    PARTITION BY security_id, reporting_period_end, publication_date ORDER BY load_timestamp DESC, row_id DESC) = 1
