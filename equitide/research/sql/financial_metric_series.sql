-- uses: statements_of_new_year, master
SELECT security_id, unnest(['revenue', 'ebitda', 'net_income']) AS metric_name, reporting_period_end,
       publication_date, unnest([revenue, ebitda, net_income]) AS metric_value
FROM statements_of_new_year SEMI JOIN master USING (security_id)
WHERE reporting_period_end BETWEEN DATE '2020-01-01' AND DATE '2023-12-31'
