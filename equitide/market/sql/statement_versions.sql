-- The deliveries that open a version of a filing, with its interval.
WITH openers AS (
    SELECT *, [revenue, ebitda, net_income, total_assets, total_liabilities, total_equity] AS state
    FROM quarterly_financials
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY security_id, reporting_period_end, publication_date ORDER BY load_timestamp, row_id))
SELECT *, row_number() OVER history::INT AS version_number, load_timestamp AS valid_from,
       lead(load_timestamp) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM openers
WINDOW history AS (PARTITION BY security_id, reporting_period_end, publication_date ORDER BY load_timestamp, row_id)
