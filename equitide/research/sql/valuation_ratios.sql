-- uses: priced_statements
SELECT security_id, price_date, reporting_period_end,
       CASE WHEN shares_outstanding > 0 THEN net_income::DOUBLE / shares_outstanding::DOUBLE END AS eps,
       CASE WHEN shares_outstanding > 0 THEN close_price::DOUBLE * shares_outstanding::DOUBLE END AS market_cap,
       CASE WHEN net_income > 0 THEN market_cap / net_income END AS pe_ratio,
       CASE WHEN total_equity > 0 THEN market_cap / total_equity END AS pb_ratio,
       CASE WHEN ebitda > 0 THEN (market_cap + total_debt - cash_balance) / ebitda END AS ev_to_ebitda
FROM priced_statements
WHERE reporting_period_end IS NOT NULL
