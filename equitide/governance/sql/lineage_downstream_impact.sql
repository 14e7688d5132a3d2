-- uses: links
WITH RECURSIVE reached(dataset, hops, nearest_origin) USING KEY (dataset) AS (
    SELECT DISTINCT output_dataset, 0, output_dataset FROM etl_job_metrics
    WHERE status = 'SUCCESS' AND output_dataset IS NOT NULL AND list_contains([c.status FOR c IN checks], 'FAIL')
    UNION ALL
    SELECT output, min(hops) + 1, min(nearest_origin)
    FROM reached JOIN links ON input = dataset
    WHERE output NOT IN (SELECT dataset FROM recurring.reached)
    GROUP BY output)
SELECT * FROM reached
