WITH buckets AS (
    SELECT resource_name, count(DISTINCT observed_at) AS point_count,
           first(metric_value ORDER BY observed_at, metric_value DESC) AS first_size,
           if(point_count > 1, first(metric_value ORDER BY observed_at DESC, metric_value DESC), NULL) AS last_size
    FROM platform_metrics
    WHERE metric_name = 'bucket_size_bytes' AND metric_value IS NOT NULL AND observed_at >= TIMESTAMP '2024-05-31'
    GROUP BY resource_name)
SELECT resource_name, point_count, last_size / pow(1024, 3) AS current_size_gb,
       (last_size - first_size) / pow(1024, 3) AS growth_gb,
       CASE WHEN first_size > 0 THEN 100 * (last_size - first_size)::DOUBLE / first_size::DOUBLE
            WHEN point_count > 1 THEN 0 END AS growth_pct,
       0.023 * current_size_gb AS monthly_cost_usd
FROM buckets
