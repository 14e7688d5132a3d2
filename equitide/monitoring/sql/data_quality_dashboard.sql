-- uses: stages
SELECT start_time::DATE AS check_date, data_source, count(DISTINCT c.rule_name) AS rules_checked,
       avg(100 * (c.total_records - c.failed_records) / c.total_records) FILTER (c.total_records > 0) AS avg_pass_rate,
       sum(c.failed_records)::BIGINT AS total_failed_records,
       count(*) FILTER (c.status = 'PASS') AS passed_checks, count(*) FILTER (c.status = 'FAIL') AS failed_checks
FROM (SELECT start_time, data_source, unnest(checks) AS c FROM stages)
WHERE start_time >= TIMESTAMP '2024-05-31' AND c IS NOT NULL
GROUP BY ALL
