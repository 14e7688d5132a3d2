-- The last usable bar of each security and date.
SELECT * FROM daily_prices
WHERE security_id IS NOT NULL AND price_date IS NOT NULL AND close_price > 0
QUALIFY row_number() OVER (PARTITION BY security_id, price_date ORDER BY row_id DESC) = 1
