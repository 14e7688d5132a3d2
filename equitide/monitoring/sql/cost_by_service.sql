-- uses: charges
WITH costs AS (
    SELECT resource_name AS service, sum(metric_value)::DECIMAL(28, 4) AS cost_usd FROM charges
    WHERE observed_at >= TIMESTAMP '2024-05-31' AND observed_at < TIMESTAMP '2024-06-30'
    GROUP BY service)
SELECT *, row_number() OVER (ORDER BY cost_usd DESC, service)::INT AS cost_rank, cost_rank <= 5 AS is_top_five,
       sum(cost_usd) OVER ()::DECIMAL(28, 4) AS total_cost_usd
FROM costs
