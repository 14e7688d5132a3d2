-- uses: prices, filings
WITH month_ends AS (
    SELECT * FROM prices
    QUALIFY price_date = max(price_date) OVER (PARTITION BY security_id, date_trunc('month', price_date)))
SELECT p.security_id, price_date, close_price, reporting_period_end, publication_date, revenue,
       publication_date < max(publication_date) OVER (PARTITION BY p.row_id, reporting_period_end) AS is_superseded
FROM month_ends p JOIN filings f ON f.security_id = p.security_id AND f.publication_date <= p.price_date
