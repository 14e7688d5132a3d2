-- uses: stages
SELECT job_run_id, stage_name, start_time, list_count(checks)::INT AS total_rules,
       len([c FOR c IN checks IF c.status = 'PASS'])::INT AS passed,
       len([c FOR c IN checks IF c.status = 'FAIL'])::INT AS failed,
       len([c FOR c IN checks IF c.status = 'WARNING'])::INT AS warnings,
       len([c FOR c IN checks IF c.status = 'ERROR'])::INT AS errors,
       100 * passed / total_rules AS pass_rate,
       CASE WHEN pass_rate < 95 THEN 'CRITICAL' WHEN pass_rate < 98 THEN 'HIGH'
            WHEN warnings > 0 THEN 'MEDIUM' ELSE 'LOW' END AS alert_level,
       pass_rate < 95 OR failed > 0 AS must_notify,
       list_sort(list_distinct([c.rule_name FOR c IN checks IF c.status = 'FAIL'])) AS failed_rules
FROM stages WHERE total_rules > 0
