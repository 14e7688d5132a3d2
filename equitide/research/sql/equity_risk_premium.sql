-- uses: statements, prices, final_releases
SELECT reporting_period_end, count(*) AS company_count,
       avg(close_price::DOUBLE * shares_outstanding::DOUBLE / net_income::DOUBLE) AS market_pe,
       indicator_value AS bond_yield_10y,
       100 / nullif(market_pe, 0) - indicator_value::DOUBLE AS equity_risk_premium
FROM statements s
JOIN prices p ON p.security_id = s.security_id AND p.price_date = s.reporting_period_end
JOIN final_releases ON indicator_name = 'BOND_10Y_YIELD' AND indicator_date = reporting_period_end
WHERE reporting_period_end >= DATE '2020-01-01' AND net_income <> 0 AND shares_outstanding > 0
GROUP BY reporting_period_end, indicator_value
