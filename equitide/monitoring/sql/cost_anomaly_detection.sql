-- uses: charges
WITH days AS (
    SELECT resource_name AS service, observed_at::DATE AS usage_date, sum(metric_value)::DECIMAL(28, 4) AS cost_usd
    FROM charges GROUP BY ALL),
learned AS (
    SELECT *, count(*) OVER earlier::INT AS history_days,
           if(history_days >= 7, median(cost_usd::DOUBLE) OVER earlier, NULL) AS usual_cost_usd,
           mad(cost_usd::DOUBLE) OVER earlier AS deviation
    FROM days
    WINDOW earlier AS (PARTITION BY service ORDER BY usage_date
                       RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT * EXCLUDE (deviation),
       (cost_usd - usual_cost_usd) / greatest(1.4826 * deviation, 0.05 * abs(usual_cost_usd), 0.01) AS score,
       coalesce(abs(score) > 3.5, false) AS is_anomaly,
       CASE WHEN score > 3.5 THEN 'SPIKE' WHEN score < -3.5 THEN 'DROP' END AS direction
FROM learned
