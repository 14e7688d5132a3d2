-- uses: changes, master, trading_days
SELECT price_date, sector, count(*) AS security_count, avg(adj) AS avg_close_price, sum(adj_volume) AS total_volume,
       avg(change) AS avg_price_change_pct, stddev_samp(change) AS price_change_stddev
FROM changes JOIN master USING (security_id) JOIN trading_days ON day = price_date
WHERE year(price_date) BETWEEN 2000 AND 2030
GROUP BY price_date, sector
