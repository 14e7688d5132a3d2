-- uses: prices
WITH usable AS (
    SELECT *, load_timestamp < TIMESTAMP '2024-01-01' AS is_early FROM daily_prices
    WHERE security_id IS NOT NULL AND price_date IS NOT NULL AND close_price > 0)
SELECT price_date,
       CASE WHEN bool_and(is_early) THEN 'KEPT' WHEN bool_or(is_early) THEN 'REPLACED' ELSE 'ADDED' END AS outcome,
       count(DISTINCT security_id) FILTER (is_early) AS rows_before, count(DISTINCT security_id) AS rows_after,
       sum(close_price) FILTER (row_id IN (SELECT row_id FROM prices))::DECIMAL(28, 4) AS close_sum
FROM usable
GROUP BY price_date
