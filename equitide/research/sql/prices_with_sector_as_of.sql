-- uses: prices, master
SELECT p.security_id, p.price_date, p.close_price, s.row_id IS NOT NULL AS is_known,
       s.sector, s.market_cap_category, m.sector AS current_sector
FROM prices p
LEFT JOIN security_master s ON s.security_id = p.security_id AND s.snapshot_date <= p.price_date
LEFT JOIN master m ON m.security_id = p.security_id
QUALIFY row_number() OVER (PARTITION BY p.row_id ORDER BY s.snapshot_date DESC, s.row_id DESC) = 1
