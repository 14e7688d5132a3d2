WITH allowed AS (
    SELECT * FROM (SELECT table_name, unnest(relationships, recursive := true) FROM metadata_registry)
    WHERE is_valid AND child_table IN (SELECT table_name FROM metadata_registry))
SELECT table_name, child_table AS related_table, join_condition, temporal_constraint FROM allowed
UNION
SELECT child_table, table_name, join_condition, temporal_constraint FROM allowed
