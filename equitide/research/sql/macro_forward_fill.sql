-- uses: prices, known_releases
SELECT security_id, p.price_date, close_price, r.known.value AS repo_rate, c.known.value AS cpi,
       c.known.period AS cpi_date, u.known.value AS usd_inr
FROM prices p
LEFT JOIN known_releases r ON r.price_date = p.price_date AND r.indicator_name = 'REPO_RATE'
LEFT JOIN known_releases c ON c.price_date = p.price_date AND c.indicator_name = 'CPI'
LEFT JOIN known_releases u ON u.price_date = p.price_date AND u.indicator_name = 'USD_INR'
