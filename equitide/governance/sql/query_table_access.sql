-- uses: logged_sql
WITH named AS (
    SELECT DISTINCT query_id, user_name,
           nullif(rtrim(unnest(regexp_extract_all(text, '(from|join)\s+(\w+\.)?(\w+)', 2)), '.'), '') AS schema_name,
           unnest(regexp_extract_all(text, '(from|join)\s+(\w+\.)?(\w+)', 3)) AS table_name
    FROM logged_sql)
SELECT n.*, count(r.table_id) > 0 AS is_registered, count(*) FILTER (r.is_queryable) > 0 AS is_queryable
FROM named n
LEFT JOIN metadata_registry r
  ON r.table_name = n.table_name AND (n.schema_name IS NULL OR r.schema_name = n.schema_name)
WHERE n.table_name NOT IN ('select', 'where', 'group', 'order', 'having')
GROUP BY ALL
