-- uses: latest_momentum, ratios, master
SELECT security_id, security_name, ebitda_margin_pct, margin_4q_ago_pct AS previous_margin_pct, return_6m_pct
FROM master JOIN ratios USING (security_id) JOIN latest_momentum USING (security_id)
WHERE is_latest AND market_cap_category = 'MIDCAP' AND ebitda_margin_pct > margin_4q_ago_pct AND return_6m_pct > 1e-9
ORDER BY return_6m_pct DESC, security_id
LIMIT 50
