-- uses: adjusted
WITH marked AS (
    SELECT security_id, price_date, 100 * (adj / max(adj) OVER history - 1) AS drawdown,
           row_number() OVER history AS n,
           price_date = max(price_date) OVER (PARTITION BY security_id) AS is_last
    FROM adjusted WHERE price_date <= DATE '2024-06-30'
    WINDOW history AS (PARTITION BY security_id ORDER BY price_date)),
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY security_id ORDER BY n) AS run
    FROM marked WHERE round(drawdown, 8) <= -10)
SELECT security_id, min(price_date) AS start_date, max(price_date) AS end_date, count(*) AS price_days,
       min(drawdown) AS max_drawdown_pct, bool_or(is_last) AS is_open
FROM runs
GROUP BY security_id, run
