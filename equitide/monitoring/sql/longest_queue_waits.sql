SELECT row_number() OVER (ORDER BY queue_time_ms DESC, query_id)::INT AS rank_number, query_id, service_class,
       query_timestamp, queue_time_ms / 1000 AS queue_seconds, execution_time_ms / 1000 AS exec_seconds
FROM query_audit_log
WHERE query_timestamp >= TIMESTAMP '2024-06-23' AND queue_time_ms > 0
QUALIFY rank_number <= 50
