WITH judged AS (
    SELECT *, CASE
        WHEN security_id IS NULL OR price_date IS NULL OR volume IS NULL OR open_price IS NULL
          OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL THEN 'NULL_FIELD'
        WHEN price_date > DATE '2024-07-31' THEN 'FUTURE_DATE'
        WHEN price_date < DATE '2000-01-01' THEN 'OLD_DATE'
        WHEN least(open_price, high_price, low_price, close_price) <= 0 THEN 'NON_POSITIVE'
        WHEN greatest(open_price, high_price, low_price, close_price) > 1000000 THEN 'EXTREME_PRICE'
        WHEN high_price < low_price THEN 'HIGH_BELOW_LOW'
        WHEN close_price NOT BETWEEN low_price AND high_price THEN 'CLOSE_OUTSIDE_RANGE' END AS reason
    FROM daily_prices)
SELECT q.row_id, q.security_id, q.price_date, q.source_file, q.reason,
       if(c.row_id IS NULL, 'OPEN', 'RESOLVED') AS status, c.row_id AS resolved_by, c.load_timestamp AS resolved_at,
       (coalesce(c.load_timestamp::DATE, DATE '2024-07-31') - q.load_timestamp::DATE)::INT AS days_open
FROM judged q
LEFT JOIN (SELECT * FROM judged WHERE reason IS NULL) c
  ON c.security_id = q.security_id AND c.price_date = q.price_date AND c.row_id > q.row_id
WHERE q.reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY q.row_id ORDER BY c.row_id) = 1
