-- The last flow report of each security and date.
SELECT * FROM institutional_flows
WHERE security_id IS NOT NULL AND flow_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY security_id, flow_date ORDER BY row_id DESC) = 1
