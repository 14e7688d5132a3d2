WITH sizes AS (
    SELECT 'daily_prices' AS table_name, security_id, count(*) AS n FROM daily_prices GROUP BY ALL
    UNION ALL SELECT 'institutional_flows', security_id, count(*) FROM institutional_flows GROUP BY ALL
    UNION ALL SELECT 'quarterly_financials', security_id, count(*) FROM quarterly_financials GROUP BY ALL)
SELECT table_name, count(*) AS key_count, sum(n)::BIGINT AS row_count, min(n) AS min_rows, max(n) AS max_rows,
       first(security_id ORDER BY n DESC, security_id) AS top_security_id, 100 * max_rows / row_count AS top_share_pct,
       max_rows / min_rows AS skew_ratio,
       CASE WHEN skew_ratio > 2 THEN 'HIGH' WHEN skew_ratio > 1.5 THEN 'MEDIUM' ELSE 'OK' END AS advice
FROM sizes
WHERE security_id IS NOT NULL
GROUP BY table_name
