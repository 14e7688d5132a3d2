-- uses: prices
-- Every price with the newest statement published by its day.
SELECT p.security_id, p.price_date, p.close_price, f.* EXCLUDE (security_id)
FROM prices p
LEFT JOIN quarterly_financials f ON f.security_id = p.security_id AND f.publication_date <= p.price_date
QUALIFY row_number() OVER (
    PARTITION BY p.row_id ORDER BY f.reporting_period_end DESC, f.publication_date DESC, f.row_id DESC) = 1
