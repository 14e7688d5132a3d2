-- uses: priced_statements
SELECT security_id, price_date, close_price, reporting_period_end, publication_date, revenue, net_income, total_equity
FROM priced_statements
