SELECT query_timestamp::DATE AS usage_date, count(*) AS queries_scaled, sum(charged_seconds) / 3600 AS charged_hours,
       5 * charged_hours AS estimated_cost_usd
FROM query_audit_log
WHERE query_timestamp >= TIMESTAMP '2024-05-31' AND charged_seconds IS NOT NULL
GROUP BY usage_date
