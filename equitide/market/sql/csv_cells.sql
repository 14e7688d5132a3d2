-- uses: csv_files
-- Every field of every data row under its header name, read as each type that it fits.
SELECT *,
       CASE WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}') THEN try_cast(text AS DATE) END AS day,
       CASE WHEN regexp_full_match(text, '-?\d+') THEN try_cast(text AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(text, '-?\d+(\.\d+)?') THEN text END AS number
FROM (
    SELECT file_path, feed, received_at, line_number, unnest(header) AS name, nullif(unnest(cells), '') AS text
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS cells, generate_subscripts(lines, 1) AS line_number
          FROM csv_files))
