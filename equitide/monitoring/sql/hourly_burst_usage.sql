SELECT date_trunc('hour', query_timestamp) AS hour_start, count(*) AS queries_scaled,
       sum(charged_seconds) / 3600 AS charged_hours, 5 * charged_hours AS estimated_cost_usd
FROM query_audit_log
WHERE query_timestamp >= TIMESTAMP '2024-06-23' AND charged_seconds IS NOT NULL
GROUP BY hour_start
