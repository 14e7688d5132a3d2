-- uses: statements_of_new_year, master
WITH earliest AS (
    SELECT * FROM statements_of_new_year WHERE reporting_period_end >= DATE '2014-01-03'
    QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY reporting_period_end) = 1),
latest AS (
    SELECT * FROM statements_of_new_year
    QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY reporting_period_end DESC) = 1)
SELECT m.security_id, e.reporting_period_end AS start_period, e.revenue AS start_revenue,
       l.reporting_period_end AS end_period, l.revenue AS end_revenue,
       CASE WHEN e.revenue > 0 AND l.revenue > 0
            THEN 100 * (pow(l.revenue::DOUBLE / e.revenue::DOUBLE, 0.1) - 1) END AS cagr_pct,
       EXISTS (SELECT 1 FROM index_constituents c
               WHERE c.security_id = m.security_id AND c.index_name = 'APEX_BROAD'
                 AND c.effective_date <= DATE '2024-01-01'
                 AND (c.exit_date IS NULL OR c.exit_date > DATE '2024-01-01')) AS in_index
FROM master m
LEFT JOIN earliest e ON e.security_id = m.security_id
LEFT JOIN latest l ON l.security_id = m.security_id
