-- uses: stages
SELECT job_run_id, job_name, stage_name, start_time, output_records,
       median(output_records) OVER (PARTITION BY job_name, stage_name) AS usual_records
FROM stages WHERE status = 'SUCCESS' AND output_records IS NOT NULL
QUALIFY usual_records > 0 AND 10 * output_records < usual_records
