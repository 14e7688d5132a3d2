SELECT date_trunc('month', price_date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT security_id) AS security_count, min(price_date) AS first_date, max(price_date) AS last_date,
       sum(close_price)::DECIMAL(28, 4) AS close_sum
FROM daily_prices
GROUP BY month_start
