WITH policies(zone, table_name, cutoff_date) AS (VALUES
    ('staging', 'institutional_flows', DATE '2024-06-23'),
    ('integration', 'quarterly_financials', DATE '2022-06-30'),
    ('presentation', 'daily_prices', DATE '2019-06-30'),
    ('audit', 'query_audit_log', DATE '2017-06-30')),
dated(table_name, day) AS (
    SELECT 'institutional_flows', load_timestamp::DATE FROM institutional_flows
    UNION ALL SELECT 'quarterly_financials', reporting_period_end FROM quarterly_financials
    UNION ALL SELECT 'daily_prices', price_date FROM daily_prices
    UNION ALL SELECT 'query_audit_log', query_timestamp::DATE FROM query_audit_log)
SELECT p.zone, p.table_name, cutoff_date,
       count(d.table_name) FILTER (day IS NULL OR day >= cutoff_date) AS rows_kept,
       count(*) FILTER (day < cutoff_date) AS rows_expired, min(day) FILTER (day >= cutoff_date) AS oldest_kept
FROM policies p LEFT JOIN dated d ON d.table_name = p.table_name
GROUP BY ALL
