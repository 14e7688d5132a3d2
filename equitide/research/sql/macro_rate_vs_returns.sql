-- uses: changes, final_releases
SELECT security_id, count(*) AS pair_count, avg(indicator_value::DOUBLE) AS avg_rate,
       avg(return_1m_pct) AS avg_return_pct,
       CASE WHEN min(indicator_value) < max(indicator_value) AND min(return_1m_pct) < max(return_1m_pct)
            THEN corr(indicator_value::DOUBLE, return_1m_pct) END AS correlation
FROM changes JOIN final_releases ON indicator_date = price_date
WHERE indicator_name = 'REPO_RATE' AND indicator_date >= DATE '2020-01-01' AND return_1m_pct IS NOT NULL
GROUP BY security_id
HAVING count(*) >= 3
