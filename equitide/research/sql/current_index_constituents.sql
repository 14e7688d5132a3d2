-- uses: master
SELECT index_name, security_id, security_name, sector, industry, market_cap_category, effective_date, weight
FROM index_constituents JOIN master USING (security_id)
WHERE is_current
QUALIFY row_number() OVER (
    PARTITION BY index_name, security_id ORDER BY effective_date DESC, weight DESC NULLS LAST) = 1
