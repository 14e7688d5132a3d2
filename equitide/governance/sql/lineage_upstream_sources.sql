-- uses: links
WITH RECURSIVE reached(dataset, source_dataset, hops) USING KEY (dataset, source_dataset) AS (
    SELECT DISTINCT output, output, 0 FROM links WHERE starts_with(output, 'views/')
    UNION ALL
    SELECT DISTINCT r.dataset, input, r.hops + 1
    FROM reached r JOIN links ON output = r.source_dataset
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reached seen
                      WHERE seen.dataset = r.dataset AND seen.source_dataset = input))
SELECT * FROM reached WHERE source_dataset NOT IN (SELECT output FROM links)
