WITH limits(table_name, column_name, length_limit) AS (VALUES
    ('security_master', 'security_id', 50), ('security_master', 'security_name', 200),
    ('security_master', 'isin', 12), ('security_master', 'exchange_code', 10), ('security_master', 'sector', 100),
    ('security_master', 'industry', 100), ('security_master', 'market_cap_category', 20),
    ('daily_prices', 'security_id', 50), ('daily_prices', 'data_source', 50), ('daily_prices', 'source_file', 500)),
cells AS (
    SELECT 'security_master' AS source, name, text FROM security_master
    UNPIVOT INCLUDE NULLS (text FOR name IN (
        security_id, security_name, isin, exchange_code, sector, industry, market_cap_category))
    UNION ALL
    SELECT 'daily_prices', name, text FROM daily_prices
    UNPIVOT INCLUDE NULLS (text FOR name IN (security_id, data_source, source_file)))
SELECT table_name, column_name, length_limit, count(name) AS total_count, count(name) - count(text) AS null_count,
       coalesce(100 * null_count / nullif(total_count, 0), 0) AS null_pct,
       count(*) FILTER (length(text) > length_limit) AS too_long_count, max(length(text))::INT AS longest,
       if(null_count > 0, 'FAIL', 'PASS') AS null_status, if(too_long_count > 0, 'FAIL', 'PASS') AS length_status
FROM limits LEFT JOIN cells ON source = table_name AND name = column_name
GROUP BY table_name, column_name, length_limit
