-- uses: filings, master, uploaded_statements, statement_verdicts
WITH candidates AS (
    SELECT * FROM filings
    UNION ALL BY NAME
    SELECT u.* FROM uploaded_statements u JOIN statement_verdicts USING (file_path) WHERE is_valid),
winners AS (
    SELECT * FROM candidates SEMI JOIN master USING (security_id)
    QUALIFY row_number() OVER (
        PARTITION BY security_id, reporting_period_end, publication_date
        ORDER BY received_at DESC NULLS LAST, revenue DESC NULLS LAST, net_income DESC NULLS LAST,
                 total_equity DESC NULLS LAST) = 1)
SELECT security_id, reporting_period_end, publication_date, revenue, net_income,
       CASE WHEN revenue > 0 THEN 100 * net_income::DOUBLE / revenue::DOUBLE END AS net_margin_pct,
       CASE WHEN total_equity > 0 THEN 100 * net_income::DOUBLE / total_equity::DOUBLE END AS roe_pct,
       count(*) OVER (PARTITION BY security_id, reporting_period_end) > 1 AS is_restated,
       received_at IS NOT NULL AS from_upload
FROM winners
