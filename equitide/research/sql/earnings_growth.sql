-- uses: statements, master
WITH per_share AS (
    SELECT security_id, reporting_period_end, publication_date,
           (operating_cash_flow - capital_expenditure)::DECIMAL(18, 2) AS free_cash_flow,
           CASE WHEN shares_outstanding > 0 THEN net_income::DOUBLE / shares_outstanding::DOUBLE END AS eps
    FROM statements SEMI JOIN master USING (security_id))
SELECT *, lag(eps, 4) OVER (PARTITION BY security_id ORDER BY reporting_period_end) AS eps_4q_ago,
       CASE WHEN eps_4q_ago > 0 THEN 100 * (eps / eps_4q_ago - 1) END AS eps_yoy_growth_pct
FROM per_share
