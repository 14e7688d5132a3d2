-- uses: changes, master
-- Six-month return and volatility on the latest price date of any known security.
SELECT security_id, price_date, return_6m_pct,
       stddev_samp(change) OVER (PARTITION BY security_id ORDER BY price_date ROWS 19 PRECEDING) AS volatility_20d
FROM changes SEMI JOIN master USING (security_id)
WHERE price_date <= DATE '2024-06-30'
QUALIFY price_date = max(price_date) OVER () AND return_6m_pct IS NOT NULL
