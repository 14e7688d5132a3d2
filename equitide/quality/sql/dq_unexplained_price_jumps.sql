-- uses: prices
WITH paired AS (
    SELECT security_id, price_date, lag(price_date) OVER history AS previous_date,
           close_price, lag(close_price) OVER history AS previous_close
    FROM prices
    WINDOW history AS (PARTITION BY security_id ORDER BY price_date))
SELECT *, 100 * (close_price::DOUBLE / previous_close::DOUBLE - 1) AS change_pct
FROM paired p
WHERE 2 * abs(close_price::DECIMAL(28, 4) - previous_close) > previous_close
  AND NOT EXISTS (SELECT 1 FROM corporate_actions a
                  WHERE a.security_id = p.security_id AND ex_date > previous_date AND ex_date <= price_date)
