SELECT row_number() OVER (ORDER BY execution_time_ms DESC, query_id)::INT AS rank_number, query_id, query_timestamp,
       left(trim(query_text, ' '), 200) AS text_start, execution_time_ms / 1000 AS duration_seconds,
       duration_seconds / 3600 * 1.086 AS estimated_cost_usd
FROM query_audit_log
WHERE query_timestamp >= TIMESTAMP '2024-06-23' AND execution_time_ms > 60000
QUALIFY rank_number <= 20
