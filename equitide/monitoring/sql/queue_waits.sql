SELECT service_class, count(*) AS query_count, count(*) FILTER (queue_time_ms > 0) AS waited_count,
       avg(queue_time_ms) / 1000 AS avg_queue_seconds, max(queue_time_ms) / 1000 AS max_queue_seconds,
       avg(execution_time_ms) / 1000 AS avg_exec_seconds,
       first(query_id ORDER BY queue_time_ms DESC, query_id) FILTER (queue_time_ms > 0) AS longest_wait_query_id
FROM query_audit_log
GROUP BY service_class
