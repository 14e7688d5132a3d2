-- uses: uploaded_prices
WITH new_rows AS (SELECT * FROM uploaded_prices WHERE price_date > DATE '2024-06-28')
SELECT security_id, price_date, open_price, high_price, low_price, close_price, volume,
       file_path AS source_file, max(price_date) OVER () AS high_water_mark
FROM new_rows
WHERE file_path NOT IN (
    SELECT file_path FROM new_rows
    WHERE security_id IS NULL OR close_price IS NULL OR price_date > DATE '2024-07-31'
       OR least(open_price, high_price, low_price, close_price) <= 0)
