-- uses: statements
-- Every statement with its ratios and its growth against four statements earlier.
WITH bases AS (
    SELECT *,
           CASE WHEN revenue > 0 THEN revenue::DOUBLE END AS sales,
           CASE WHEN total_assets > 0 THEN total_assets::DOUBLE END AS assets,
           CASE WHEN total_equity > 0 THEN total_equity::DOUBLE END AS equity,
           CASE WHEN net_income > 0 THEN net_income::DOUBLE END AS profit
    FROM statements)
SELECT security_id, reporting_period_end, publication_date, total_equity,
       100 * gross_profit::DOUBLE / sales AS gross_margin_pct,
       100 * ebitda::DOUBLE / sales AS ebitda_margin_pct,
       100 * ebit::DOUBLE / sales AS ebit_margin_pct,
       100 * net_income::DOUBLE / sales AS net_margin_pct,
       100 * net_income::DOUBLE / assets AS roa_pct,
       100 * net_income::DOUBLE / equity AS roe_pct,
       100 * total_equity::DOUBLE / assets AS equity_ratio_pct,
       100 * total_liabilities::DOUBLE / assets AS debt_ratio_pct,
       total_liabilities::DOUBLE / equity AS debt_to_equity,
       100 * (revenue::DOUBLE / lag(sales, 4) OVER history - 1) AS revenue_yoy_growth_pct,
       100 * (net_income::DOUBLE / lag(profit, 4) OVER history - 1) AS net_income_yoy_growth_pct,
       lag(100 * ebitda::DOUBLE / sales, 4) OVER history AS margin_4q_ago_pct,
       lead(row_id) OVER history IS NULL AS is_latest
FROM bases
WINDOW history AS (PARTITION BY security_id ORDER BY reporting_period_end)
