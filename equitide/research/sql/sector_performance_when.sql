-- uses: changes, master, known_releases
SELECT sector, avg(change) AS avg_return_pct, median(change) AS median_return_pct,
       count(*) FILTER (change > 1e-12) AS outperformance_days, count(*) AS total_days
FROM changes JOIN master USING (security_id) JOIN known_releases USING (price_date)
WHERE price_date BETWEEN DATE '2019-07-02' AND DATE '2024-06-30'
  AND indicator_name = 'REPO_RATE' AND known.value > 6
GROUP BY sector
