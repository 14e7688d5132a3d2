-- uses: uploads
-- The elements of each readable payload's list; an empty list keeps one row without an element.
SELECT file_path, feed, received_at, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
FROM (
    SELECT *, if(json_array_length(list) = 0, [NULL], list::JSON[]) AS elements
    FROM (SELECT *, json_extract(try_cast(body AS JSON), if(feed = 'macro', '$[1]', '$.data')) AS list
          FROM uploads)
    WHERE json_type(list) = 'ARRAY')
