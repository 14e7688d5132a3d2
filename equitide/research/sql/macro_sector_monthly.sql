-- uses: changes, master, final_releases
SELECT *
FROM (SELECT date_trunc('month', price_date)::DATE AS month_start, sector, count(*) AS change_count,
             avg(change) AS avg_return
      FROM changes JOIN master USING (security_id)
      WHERE change IS NOT NULL AND price_date >= DATE '2020-01-01'
      GROUP BY ALL)
JOIN (SELECT date_trunc('month', indicator_date)::DATE AS month_start, avg(indicator_value::DOUBLE) AS avg_usd_inr
      FROM final_releases WHERE indicator_name = 'USD_INR' GROUP BY ALL) USING (month_start)
