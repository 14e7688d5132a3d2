-- uses: latest_momentum, master
SELECT row_number() OVER (ORDER BY return_6m_pct DESC, security_id)::INT AS rank_number,
       security_id, security_name, sector, price_date, return_6m_pct, volatility_20d
FROM latest_momentum JOIN master USING (security_id)
QUALIFY rank_number <= 20
