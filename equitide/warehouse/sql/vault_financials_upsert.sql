-- uses: statement_versions
SELECT row_id, security_id, reporting_period_end, publication_date, revenue, ebitda, net_income, total_assets,
       total_liabilities, total_equity, valid_from, valid_to, is_current
FROM statement_versions
