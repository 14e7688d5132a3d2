-- uses: changes, master
SELECT security_id, price_date, c.open_price::DOUBLE * factor AS open_price,
       c.high_price::DOUBLE * factor AS high_price, c.low_price::DOUBLE * factor AS low_price,
       adj AS close_price, adj_volume AS volume, c.close_price AS unadjusted_close,
       adj - lag(adj) OVER history AS price_change, change AS price_change_pct,
       adj_volume - lag(adj_volume) OVER history AS volume_change,
       volume_change / nullif(lag(adj_volume) OVER history, 0) AS volume_change_pct
FROM changes c SEMI JOIN master USING (security_id)
WINDOW history AS (PARTITION BY security_id ORDER BY price_date)
