WITH texts AS (
    SELECT row_number() OVER () AS text_number, is_item, id,
           regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION SELECT true, item_id, text FROM benchmark)),
shingles AS (
    SELECT text_number, is_item, id, len(own) AS size, unnest(own) AS shingle
    FROM (SELECT *, list_distinct([
              array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
          ]) AS own
          FROM texts WHERE len(words) > 0))
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS shared_shingles, i.size AS item_shingles,
       count(*) / i.size AS containment
FROM shingles d JOIN shingles i USING (shingle)
WHERE i.is_item AND NOT d.is_item
GROUP BY d.text_number, d.id, i.text_number, i.id, i.size
HAVING containment >= 0.8
