-- uses: ratios, master
SELECT r.security_id, m.sector, r.* EXCLUDE (security_id, total_equity, margin_4q_ago_pct, is_latest)
FROM ratios r JOIN master m USING (security_id)
