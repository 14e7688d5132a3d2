-- uses: snapshots, master
WITH industries AS (
    SELECT sector, industry, min(snapshot_date) AS first_seen,
           count(*) FILTER (row_id IN (SELECT row_id FROM master WHERE delisting_date IS NULL)) AS listed_securities
    FROM snapshots WHERE sector IS NOT NULL GROUP BY sector, industry)
SELECT row_number() OVER (ORDER BY first_seen, sector, industry NULLS FIRST) AS sector_key, *,
       listed_securities > 0 AS is_active
FROM industries
