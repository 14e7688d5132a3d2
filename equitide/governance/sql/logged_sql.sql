-- Every logged statement in lower case, with the tables that it names.
SELECT *, lower(query_text) AS text,
       list_distinct(regexp_extract_all(text, '(from|join)\s+(\w+\.)?(\w+)', 3)) AS tables
FROM query_audit_log WHERE query_text IS NOT NULL
