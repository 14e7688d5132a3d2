-- uses: statements, master
SELECT sector, reporting_period_end, count(*) AS company_count, sum(revenue)::DECIMAL(28, 2) AS total_revenue
FROM statements JOIN master USING (security_id)
WHERE reporting_period_end >= DATE '2019-01-01'
GROUP BY sector, reporting_period_end
