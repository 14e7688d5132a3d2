-- uses: adjusted
-- Adjusted prices with the change since the previous price, as a ratio, and two longer returns.
SELECT *,
       adj / lag(adj) OVER history - 1 AS change,
       100 * (adj / lag(adj, 21) OVER history - 1) AS return_1m_pct,
       100 * (adj / lag(adj, 126) OVER history - 1) AS return_6m_pct
FROM adjusted
WINDOW history AS (PARTITION BY security_id ORDER BY price_date)
