WITH closed AS (
    SELECT *, (SELECT min(later.load_timestamp) FROM quarterly_financials later
               WHERE later.security_id = f.security_id AND later.reporting_period_end = f.reporting_period_end
                 AND later.load_timestamp > f.load_timestamp) AS valid_to
    FROM quarterly_financials f)
SELECT row_id, unnest(['revenue', 'ebitda', 'net_income']) AS metric_name, security_id, reporting_period_end,
       publication_date, unnest([revenue, ebitda, net_income]) AS metric_value,
       load_timestamp AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM closed
