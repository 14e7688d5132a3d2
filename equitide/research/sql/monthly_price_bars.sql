-- uses: adjusted
WITH months AS (
    SELECT date_trunc('month', day)::DATE AS month_start, max(day) AS last_trading_day
    FROM (SELECT DISTINCT last_day(price_date) - unnest(range(7))::INT AS day FROM adjusted)
    WHERE isodow(day) <= 5 AND strftime(day, '%m-%d') NOT IN ('01-26', '08-15', '10-02')
    GROUP BY 1)
SELECT security_id, month_start, count(*) AS price_days,
       first(a.open_price::DOUBLE * factor ORDER BY price_date) AS open_price,
       max(a.high_price::DOUBLE * factor) AS high_price,
       min(a.low_price::DOUBLE * factor) AS low_price,
       last(adj ORDER BY price_date) AS close_price,
       sum(adj_volume) FILTER (a.volume > 0) AS volume,
       sum(adj * adj_volume) FILTER (a.volume > 0) / sum(adj_volume) FILTER (a.volume > 0) AS vwap,
       last_trading_day, bool_or(price_date = last_trading_day) AS is_complete
FROM adjusted a JOIN months ON month_start = date_trunc('month', price_date)
GROUP BY security_id, month_start, last_trading_day
