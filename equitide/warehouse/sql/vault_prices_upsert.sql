WITH openers AS (
    SELECT *, (open_price, high_price, low_price, close_price, volume, turnover) AS state
    FROM daily_prices
    WHERE security_id IS NOT NULL AND price_date IS NOT NULL
      AND list_count([open_price, high_price, low_price, close_price]) = 4
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY security_id, price_date ORDER BY load_timestamp, row_id))
SELECT row_id, security_id, price_date, open_price, high_price, low_price, close_price, volume, turnover,
       load_timestamp AS valid_from,
       lead(load_timestamp) OVER (PARTITION BY security_id, price_date ORDER BY load_timestamp, row_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM openers
