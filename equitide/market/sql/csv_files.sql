-- uses: uploads
-- Each upload as a list of lines, each line as a list of unquoted fields.
SELECT file_path, feed, received_at, coalesce(lines[1], []) AS header, lines[2:] AS lines
FROM (
    SELECT *, [
        [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)]
        FOR line IN regexp_extract_all(regexp_replace(body, '^\x{FEFF}', ''), '(?:"[^"]*"|[^\r\n])+')] AS lines
    FROM uploads)
