-- uses: statements, prices, master, trading_days
SELECT 'financial_ratios' AS view_name, count(*) AS row_count FROM statements JOIN master USING (security_id)
UNION ALL
SELECT 'rolling_returns', count(*) FROM prices JOIN master USING (security_id)
UNION ALL
SELECT 'current_index_constituents', count(DISTINCT (index_name, security_id))
FROM index_constituents JOIN master USING (security_id) WHERE is_current
UNION ALL
SELECT 'sector_daily_aggregates', count(DISTINCT (price_date, sector))
FROM prices JOIN master USING (security_id) JOIN trading_days ON day = price_date
WHERE year(day) BETWEEN 2000 AND 2030
UNION ALL
SELECT 'market_cap_rankings', count(*) FROM master WHERE delisting_date IS NULL
