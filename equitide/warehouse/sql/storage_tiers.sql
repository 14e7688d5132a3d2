WITH dated(table_name, day) AS (
    SELECT 'daily_prices', price_date FROM daily_prices
    UNION ALL SELECT 'institutional_flows', flow_date FROM institutional_flows
    UNION ALL SELECT 'quarterly_financials', reporting_period_end FROM quarterly_financials)
SELECT table_name,
       CASE WHEN day < DATE '2019-06-30' THEN 'COLD' WHEN day < DATE '2022-06-30' THEN 'WARM' ELSE 'HOT' END AS tier,
       count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM dated
GROUP BY table_name, tier
