-- uses: statements
WITH past AS (
    SELECT * FROM quarterly_financials WHERE publication_date <= DATE '2023-04-30'
    QUALIFY row_number() OVER (
        PARTITION BY security_id, reporting_period_end ORDER BY publication_date DESC, row_id DESC) = 1)
SELECT security_id, reporting_period_end,
       p.publication_date AS published_then, p.revenue AS revenue_then,
       s.publication_date AS published_now, s.revenue AS revenue_now,
       (s.revenue - p.revenue)::DECIMAL(18, 2) AS revenue_delta,
       CASE WHEN p.revenue > 0 THEN 100 * revenue_delta::DOUBLE / p.revenue::DOUBLE END AS delta_pct
FROM past p JOIN statements s USING (security_id, reporting_period_end)
