-- uses: research/rolling_returns, master
SELECT security_id, security_name, price_date,
       (row_number() OVER (PARTITION BY security_id ORDER BY price_date DESC))::INT AS recency,
       close_price, return_1m_pct, return_6m_pct, return_1y_pct, volatility_20d
FROM rolling_returns JOIN master USING (security_id)
WHERE price_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
