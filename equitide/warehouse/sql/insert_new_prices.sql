SELECT security_id, price_date, row_id, close_price, volume,
       if(load_timestamp < TIMESTAMP '2023-01-01', 1, 2) AS batch_number
FROM daily_prices
WHERE price_date IS NOT NULL AND close_price IS NOT NULL AND security_id IN (SELECT security_id FROM security_master)
QUALIFY row_number() OVER (PARTITION BY security_id, price_date ORDER BY batch_number, row_id) = 1
