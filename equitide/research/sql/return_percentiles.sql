-- uses: changes
SELECT security_id, price_date, return_1m_pct,
       percent_rank() OVER (PARTITION BY price_date ORDER BY round(return_1m_pct, 8)) AS percentile
FROM changes
WHERE return_1m_pct IS NOT NULL
