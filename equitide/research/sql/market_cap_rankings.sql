-- uses: latest_prices, ratios, master
WITH listed AS (
    SELECT m.security_id, sector, close_price, price_date AS price_as_of_date, total_equity,
           reporting_period_end AS equity_as_of_date,
           close_price::DECIMAL(20, 4) * coalesce(total_equity, 0) AS exact_cap
    FROM master m
    LEFT JOIN latest_prices p ON p.security_id = m.security_id
    LEFT JOIN ratios r ON r.security_id = m.security_id AND is_latest
    WHERE delisting_date IS NULL)
SELECT * EXCLUDE (exact_cap), exact_cap::DOUBLE AS approx_market_cap,
       ntile(100) OVER (ORDER BY exact_cap NULLS LAST, security_id)::INT AS market_cap_percentile
FROM listed
