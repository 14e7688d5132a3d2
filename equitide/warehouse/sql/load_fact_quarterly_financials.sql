-- uses: filings, master
SELECT security_id, reporting_period_end, publication_date, revenue, gross_profit, ebitda, ebit, net_income,
       total_assets, total_liabilities, total_equity, operating_cash_flow,
       (operating_cash_flow - capital_expenditure)::DECIMAL(18, 2) AS free_cash_flow, publication_date AS as_of_date,
       count(*) OVER (PARTITION BY security_id, reporting_period_end) > 1 AS is_restated
FROM filings SEMI JOIN master USING (security_id)
