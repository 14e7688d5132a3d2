-- Each dataset that a successful stage read, with the one it wrote.
SELECT DISTINCT * FROM (
    SELECT unnest(input_datasets) AS input, output_dataset AS output FROM etl_job_metrics WHERE status = 'SUCCESS')
WHERE input IS NOT NULL AND output IS NOT NULL
