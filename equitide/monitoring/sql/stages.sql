-- The log of load stages with identical rows counted once.
SELECT DISTINCT * FROM etl_job_metrics
