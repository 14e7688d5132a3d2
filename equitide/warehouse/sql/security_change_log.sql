-- uses: snapshots
WITH dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM snapshots GROUP BY snapshot_date),
states AS (
    SELECT snapshot_date, security_id, (security_name, isin, exchange_code, sector, industry, market_cap_category,
                                        listing_date, delisting_date, delisting_reason) AS state
    FROM snapshots),
earlier AS (
    SELECT d.snapshot_date, security_id, state FROM dates d JOIN states s ON s.snapshot_date = d.previous_date)
SELECT snapshot_date, previous_date,
       count(*) FILTER (e.security_id IS NULL) AS insert_count,
       count(*) FILTER (e.security_id = s.security_id AND e.state IS DISTINCT FROM s.state) AS update_count,
       count(*) FILTER (s.security_id IS NULL) AS delete_count,
       count(*) FILTER (e.security_id = s.security_id AND e.state IS NOT DISTINCT FROM s.state) AS unchanged_count
FROM states s FULL JOIN earlier e USING (snapshot_date, security_id) JOIN dates USING (snapshot_date)
GROUP BY snapshot_date, previous_date
