WITH days AS (
    SELECT 'daily_prices' AS table_name, security_id, price_date AS next_date FROM daily_prices
    UNION SELECT 'institutional_flows', security_id, flow_date FROM institutional_flows)
SELECT table_name, security_id,
       lag(next_date) OVER (PARTITION BY table_name, security_id ORDER BY next_date) AS previous_date,
       next_date, (next_date - previous_date)::INT AS gap_days
FROM days
WHERE security_id IS NOT NULL AND next_date IS NOT NULL
QUALIFY gap_days > 5
