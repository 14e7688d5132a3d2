-- uses: filings
SELECT security_id, reporting_period_end, publication_date,
       row_number() OVER versions::INT AS version_number, revenue, net_income,
       (revenue - lag(revenue) OVER versions)::DECIMAL(18, 2) AS revenue_change,
       (net_income - lag(net_income) OVER versions)::DECIMAL(18, 2) AS net_income_change,
       (publication_date - min(publication_date) OVER period)::INT AS days_since_first,
       delivery_count
FROM filings
JOIN (SELECT security_id, reporting_period_end, publication_date, count(*) AS delivery_count
      FROM quarterly_financials GROUP BY ALL) USING (security_id, reporting_period_end, publication_date)
WINDOW period AS (PARTITION BY security_id, reporting_period_end),
       versions AS (PARTITION BY security_id, reporting_period_end ORDER BY publication_date)
QUALIFY count(*) OVER period > 1
