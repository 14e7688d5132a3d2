-- uses: snapshots
WITH hub AS (
    SELECT row_number() OVER (ORDER BY min(load_timestamp), security_id) AS hub_key, security_id,
           min(load_timestamp) AS first_loaded
    FROM security_master GROUP BY security_id),
openers AS (
    SELECT *, (security_name, sector) AS state FROM snapshots
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY security_id ORDER BY snapshot_date))
SELECT hub_key, security_id, first_loaded, security_name, sector, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY security_id ORDER BY snapshot_date) AS valid_to
FROM hub JOIN openers USING (security_id)
