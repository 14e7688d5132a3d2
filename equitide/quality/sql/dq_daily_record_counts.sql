-- uses: trading_days, master
WITH counted AS (
    SELECT day AS price_date,
           (SELECT count(*) FROM master
            WHERE listing_date <= day AND (delisting_date IS NULL OR delisting_date > day)) AS expected_count,
           (SELECT count(DISTINCT security_id) FROM daily_prices p WHERE p.price_date = day) AS actual_count
    FROM trading_days WHERE day BETWEEN DATE '2019-01-01' AND DATE '2024-06-28')
SELECT *, 100 * abs(actual_count - expected_count) / nullif(expected_count, 0) AS diff_pct,
       if(10 * abs(actual_count - expected_count) > expected_count, 'FAIL', 'PASS') AS status
FROM counted
