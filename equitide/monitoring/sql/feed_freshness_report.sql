WITH records AS (
    SELECT 'daily_prices' AS table_name, price_date AS business_date, min(load_timestamp) AS arrived_at,
           750 AS due_minutes, 2 AS grace_hours
    FROM daily_prices WHERE security_id IS NOT NULL GROUP BY security_id, price_date
    UNION ALL
    SELECT 'institutional_flows', flow_date, min(load_timestamp), 810, 2
    FROM institutional_flows WHERE security_id IS NOT NULL GROUP BY security_id, flow_date
    UNION ALL
    SELECT 'quarterly_financials', publication_date, min(load_timestamp), 1440, 48
    FROM quarterly_financials GROUP BY security_id, reporting_period_end, publication_date),
lags AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(business_date + to_minutes(due_minutes))) / 3600e6 AS hours
    FROM records WHERE business_date IS NOT NULL)
SELECT table_name, business_date, count(*) AS record_count, count(*) FILTER (hours > grace_hours) AS late_count,
       quantile_cont(hours, 0.5) AS median_lag_hours, quantile_cont(hours, 0.95) AS p95_lag_hours,
       max(arrived_at) AS complete_at
FROM lags GROUP BY ALL
