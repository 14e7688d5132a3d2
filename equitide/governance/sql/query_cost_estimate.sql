-- uses: logged_sql
WITH filtered AS (
    SELECT query_id, text, tables,
           CASE WHEN contains(text, 'between') AND regexp_matches(text, 'date|period') THEN
                    CASE WHEN regexp_matches(text, '1 year|12 month') THEN 0.05
                         WHEN regexp_matches(text, '3 year|36 month') THEN 0.15
                         WHEN regexp_matches(text, '5 year|60 month') THEN 0.25 ELSE 0.1 END
                WHEN contains(text, 'security_key') AND contains(text, '=') THEN 0.0003
                WHEN contains(text, 'index_name') AND contains(text, '=') THEN
                    CASE WHEN contains(text, 'apex_leaders') THEN 0.017
                         WHEN contains(text, 'apex_broad') THEN 0.167 ELSE 0.05 END
                WHEN contains(text, 'sector') AND contains(text, '=') THEN 0.1
                ELSE 1 END AS base,
           if(contains(text, 'where'), greatest(base * pow(0.5, len(string_split(text, ' and ')) - 1), 0.0001), 1)
               AS selectivity
    FROM logged_sql),
sizes AS (SELECT table_name, max(row_count_estimate) AS size FROM metadata_registry GROUP BY table_name)
SELECT query_id, coalesce(sum(floor(round(size * selectivity, 6))), 0)::BIGINT AS estimated_rows,
       estimated_rows * 0.005::DOUBLE / 1e6 AS estimated_cost_usd, estimated_rows > 100000000 AS should_reject,
       estimated_rows > 10000000 AS is_large_scan, estimated_rows > 100000 AND NOT contains(text, 'limit') AS needs_limit
FROM filtered LEFT JOIN sizes ON list_contains(tables, table_name)
GROUP BY query_id, text
