WITH texts AS (
    SELECT row_number() OVER () AS text_number, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words
    FROM documents WHERE doc_id IS NOT NULL),
postings AS (
    SELECT text_number, doc_id, length, term, count(*) AS uses
    FROM (SELECT text_number, doc_id, len(words) AS length, unnest(words) AS term FROM texts)
    GROUP BY ALL),
weights AS (
    SELECT term,
           ln(1 + ((SELECT count(*) FROM texts) - count(*) + 0.5e0) / (count(*) + 0.5e0)) AS weight
    FROM postings GROUP BY term),
asked AS (SELECT DISTINCT doc_id AS query_id, term FROM postings WHERE doc_id % 100 = 0),
scores AS (
    -- Each term's part is rounded up to a whole number of 2^-24.
    SELECT query_id, doc_id,
           sum(ceil(pow(2, 24) * weight * 2.2 * uses / (
               uses + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM texts))
           ))) / pow(2, 24) AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term)
    GROUP BY query_id, doc_id, text_number)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
