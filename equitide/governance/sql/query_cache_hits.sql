WITH RECURSIVE numbered AS (
    SELECT query_id, query_text, query_timestamp, query_status,
           row_number() OVER (PARTITION BY query_text ORDER BY query_timestamp, query_id) AS n
    FROM query_audit_log WHERE query_text IS NOT NULL),
replay(query_text, n, query_id, is_hit, entry_id, stored_at) AS (
    SELECT DISTINCT query_text, 0::BIGINT, NULL::BIGINT, false, NULL::BIGINT, NULL::TIMESTAMP FROM numbered
    UNION ALL
    SELECT q.query_text, q.n, q.query_id,
           coalesce(q.query_timestamp < r.stored_at + INTERVAL 24 HOUR, false) AS hit,
           if(NOT hit AND q.query_status = 'SUCCESS', q.query_id, r.entry_id),
           if(NOT hit AND q.query_status = 'SUCCESS', q.query_timestamp, r.stored_at)
    FROM replay r JOIN numbered q ON q.query_text = r.query_text AND q.n = r.n + 1)
SELECT query_id, is_hit, if(is_hit, entry_id, NULL) AS served_by FROM replay WHERE n > 0
