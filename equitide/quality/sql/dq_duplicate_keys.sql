WITH keyed AS (
    SELECT 'daily_prices' AS table_name, security_id, price_date AS key_date, NULL::DATE AS publication_date,
           row_id, close_price::TEXT AS compared FROM daily_prices
    UNION ALL
    SELECT 'institutional_flows', security_id, flow_date, NULL, row_id, fii_buy_value::TEXT FROM institutional_flows
    UNION ALL
    SELECT 'quarterly_financials', security_id, reporting_period_end, publication_date, row_id, revenue::TEXT
    FROM quarterly_financials)
SELECT table_name, security_id, key_date, publication_date, count(*) AS row_count, count(*) - 1 AS extra_rows,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       count(DISTINCT coalesce(compared, '')) > 1 AS is_conflict
FROM keyed
GROUP BY table_name, security_id, key_date, publication_date
HAVING count(*) > 1
