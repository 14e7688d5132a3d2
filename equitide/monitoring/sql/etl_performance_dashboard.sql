-- uses: stages
SELECT date_trunc('hour', start_time) AS hour_start, job_name, data_source, count(*) AS job_runs,
       avg(epoch(end_time - start_time)) AS avg_duration_seconds,
       max(epoch(end_time - start_time)) AS max_duration_seconds,
       sum(input_records)::BIGINT AS total_input_records, sum(output_records)::BIGINT AS total_output_records,
       sum(failed_records)::BIGINT AS total_failed_records,
       avg(if(input_records > 0 AND output_records > 0, 100 * output_records / input_records, 0)) AS avg_success_rate,
       count(*) FILTER (status = 'SUCCESS') AS successful_runs, count(*) FILTER (status = 'FAILED') AS failed_runs
FROM stages WHERE start_time >= TIMESTAMP '2024-06-23'
GROUP BY ALL
