-- uses: logged_sql, valid_joins
WITH mentions AS (
    SELECT query_id, text, unnest(words) AS word, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT *, regexp_extract_all(text, '(from|join)\s+(\w+\.)?(\w+)', 1) AS words,
                 regexp_extract_all(text, '(from|join)\s+(\w+\.)?(\w+)', 3) AS names FROM logged_sql)),
joins AS (
    SELECT *, (count(*) FILTER (word = 'join') OVER so_far)::INT AS join_number,
           coalesce(max(place) FILTER (word = 'from') OVER so_far, 0) AS opened_at
    FROM mentions WINDOW so_far AS (PARTITION BY query_id ORDER BY place)
    QUALIFY word = 'join'),
judged AS (
    SELECT j.query_id, join_number,
           coalesce(arg_max(c.name, c.place) FILTER (v.table_name IS NOT NULL), arg_max(c.name, c.place)) AS left_table,
           j.name AS right_table,
           CASE WHEN j.name NOT IN (SELECT table_name FROM metadata_registry) THEN 'UNKNOWN_TABLE'
                WHEN count(v.table_name) = 0 THEN 'NOT_ALLOWED'
                WHEN count(v.table_name) FILTER (contains(j.text, lower(coalesce(temporal_constraint, '')))) = 0
                THEN 'MISSING_CONSTRAINT' ELSE 'ALLOWED' END AS verdict
    FROM joins j
    LEFT JOIN mentions c ON c.query_id = j.query_id AND c.place >= opened_at AND c.place < j.place
    LEFT JOIN valid_joins v ON v.table_name = j.name AND v.related_table = c.name
    GROUP BY j.query_id, join_number, j.name)
SELECT *, bool_and(verdict = 'ALLOWED') OVER (PARTITION BY query_id) AS query_allowed FROM judged
