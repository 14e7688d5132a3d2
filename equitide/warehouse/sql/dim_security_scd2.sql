-- uses: snapshots
WITH openers AS (
    SELECT *, (security_name, isin, exchange_code, sector, industry, market_cap_category, listing_date,
               delisting_date, delisting_reason) AS state
    FROM snapshots
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY security_id ORDER BY snapshot_date))
SELECT row_number() OVER (ORDER BY snapshot_date, security_id) AS security_key,
       * EXCLUDE (row_id, snapshot_date, load_timestamp, state), snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY security_id ORDER BY snapshot_date) AS valid_to,
       valid_to IS NULL AS is_current
FROM openers
