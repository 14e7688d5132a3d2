-- uses: latest_momentum, latest_prices, ratios, master
SELECT security_id, security_name, sector,
       CASE WHEN delisting_date IS NULL THEN close_price::DOUBLE * total_equity::DOUBLE END AS market_cap,
       roe_pct, revenue_yoy_growth_pct AS revenue_growth_pct, return_6m_pct
FROM master
JOIN ratios USING (security_id)
JOIN latest_momentum USING (security_id)
JOIN latest_prices USING (security_id)
WHERE is_latest AND roe_pct >= 15 AND revenue_yoy_growth_pct >= 10 AND return_6m_pct >= 5
  AND sector IN ('Technology', 'Financial Services')
ORDER BY return_6m_pct DESC, security_id
LIMIT 100
