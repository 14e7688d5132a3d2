-- uses: charges
WITH days AS (
    SELECT observed_at::DATE AS usage_date, sum(metric_value)::DECIMAL(28, 4) AS cost_usd FROM charges GROUP BY ALL)
SELECT *, sum(cost_usd) OVER (PARTITION BY date_trunc('month', usage_date) ORDER BY usage_date)::DECIMAL(28, 4)
              AS month_to_date_usd,
       month_to_date_usd::DOUBLE / 50 AS budget_used_pct, month_to_date_usd > 4000 AS is_alert
FROM days
