WITH ids AS (
    SELECT 'daily_prices' AS table_name, security_id FROM daily_prices
    UNION ALL SELECT 'quarterly_financials', security_id FROM quarterly_financials
    UNION ALL SELECT 'institutional_flows', security_id FROM institutional_flows
    UNION ALL SELECT 'corporate_actions', security_id FROM corporate_actions
    UNION ALL SELECT 'index_constituents', security_id FROM index_constituents)
SELECT table_name, security_id, count(*) AS failed_count, any_value(total) AS total_count
FROM (SELECT *, count(*) OVER (PARTITION BY table_name) AS total FROM ids)
ANTI JOIN security_master USING (security_id)
GROUP BY table_name, security_id
