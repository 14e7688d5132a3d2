-- uses: prices
-- Each security's last price through June 2024.
SELECT * FROM prices WHERE price_date <= DATE '2024-06-30'
QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY price_date DESC) = 1
