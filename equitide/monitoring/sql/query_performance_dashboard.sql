SELECT date_trunc('hour', query_timestamp) AS hour_start, count(*) AS query_count,
       count(*) FILTER (query_status IN ('FAILED', 'TIMEOUT')) AS aborted_count, avg(seconds) AS avg_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds,
       max(seconds) AS max_seconds,
       avg(CASE WHEN seconds > 60 THEN 80 WHEN seconds > 30 THEN 50 ELSE 20 END) AS avg_load_pct,
       avg(rows_returned) AS avg_rows_returned, sum(rows_scanned)::BIGINT AS total_rows_scanned
FROM (SELECT *, execution_time_ms / 1000 AS seconds FROM query_audit_log)
WHERE query_timestamp >= TIMESTAMP '2024-06-23'
GROUP BY hour_start
