-- uses: logged_sql
SELECT query_id, 'FULL_SCAN' AS advice,
       unnest(list_intersect(tables, ['fact_daily_prices', 'fact_quarterly_financials', 'mv_rolling_returns']))
           AS table_name
FROM logged_sql WHERE NOT contains(text, 'where')
UNION ALL
SELECT query_id, 'USE_VIEW', 'mv_precomputed_ratios' FROM logged_sql
WHERE 'fact_quarterly_financials' IN tables AND 'mv_precomputed_ratios' NOT IN tables
  AND regexp_matches(text, 'margin|ratio|roe|roa')
UNION ALL
SELECT query_id, 'USE_VIEW', 'mv_rolling_returns' FROM logged_sql
WHERE 'fact_daily_prices' IN tables AND 'mv_rolling_returns' NOT IN tables
  AND regexp_matches(text, 'return|momentum|lag\(')
UNION ALL
SELECT query_id, 'CROSS_JOIN', NULL FROM logged_sql WHERE contains(text, 'cross join')
