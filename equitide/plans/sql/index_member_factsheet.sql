-- uses: research/current_index_constituents, research/financial_ratios, research/rolling_returns, research/market_cap_rankings, research/sector_daily_aggregates
WITH last_ratios AS (
    SELECT * FROM financial_ratios
    QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY reporting_period_end DESC) = 1),
last_returns AS (
    SELECT * FROM rolling_returns WHERE price_date <= DATE '2024-06-30'
    QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY price_date DESC) = 1)
SELECT m.index_name, m.security_id, m.security_name, m.sector,
       f.reporting_period_end, f.roe_pct, f.ebitda_margin_pct, f.revenue_yoy_growth_pct,
       r.price_date, r.close_price, r.return_1d_pct, r.return_6m_pct, r.volatility_20d,
       c.market_cap_percentile, 100 * s.avg_price_change_pct AS sector_return_1d_pct
FROM current_index_constituents m
LEFT JOIN last_ratios f ON f.security_id = m.security_id
LEFT JOIN last_returns r ON r.security_id = m.security_id
LEFT JOIN market_cap_rankings c ON c.security_id = m.security_id
LEFT JOIN sector_daily_aggregates s ON s.price_date = r.price_date AND s.sector IS NOT DISTINCT FROM m.sector
