WITH phrases AS (
    SELECT DISTINCT column_name, trim(lower(unnest(list_append(string_split(synonyms, ','), business_term))), ' ') AS phrase
    FROM (SELECT unnest(column_list, recursive := true) FROM metadata_registry))
SELECT query_id, column_name, first(phrase ORDER BY length(phrase) DESC, phrase) AS best_phrase,
       count(*) AS phrase_count
FROM query_audit_log JOIN phrases ON contains(lower(nl_query), phrase)
WHERE column_name IS NOT NULL AND phrase <> ''
GROUP BY query_id, column_name
