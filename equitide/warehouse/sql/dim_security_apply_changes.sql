-- uses: snapshots, master
WITH seen AS (
    SELECT * FROM snapshots WHERE snapshot_date < DATE '2023-07-01'
    UNION ALL
    SELECT * FROM master WHERE snapshot_date >= DATE '2023-07-01'),
openers AS (
    SELECT *, (security_name, sector, market_cap_category) AS state FROM seen
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY security_id ORDER BY snapshot_date))
SELECT security_id, security_name, sector, market_cap_category, snapshot_date AS valid_from,
       lead(snapshot_date) OVER history AS valid_to, valid_to IS NULL AS is_current,
       CASE WHEN valid_to >= DATE '2023-07-01' THEN 'CLOSED'
            WHEN snapshot_date < DATE '2023-07-01' THEN 'UNTOUCHED'
            WHEN row_number() OVER history = 1 THEN 'NEW'
            ELSE 'CHANGED' END AS effect
FROM openers
WINDOW history AS (PARTITION BY security_id ORDER BY snapshot_date)
