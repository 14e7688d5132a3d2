-- uses: adjusted, flows
WITH levels AS (
    SELECT price_date, avg(adj) AS level FROM adjusted
    WHERE price_date BETWEEN DATE '2019-07-02' AND DATE '2024-06-30'
      AND security_id IN (SELECT security_id FROM index_constituents WHERE index_name = 'APEX_LEADERS' AND is_current)
    GROUP BY price_date),
drawdowns AS (
    SELECT price_date, 100 * (level / max(level) OVER (ORDER BY price_date) - 1) AS drawdown FROM levels)
SELECT min(price_date) AS drawdown_start_date, max(price_date) AS drawdown_end_date, min(drawdown) AS drawdown_pct,
       sum(fii_buy_value - fii_sell_value)::DECIMAL(28, 2) AS total_fii_flow,
       avg(fii_buy_value - fii_sell_value)::DOUBLE AS avg_daily_fii_flow
FROM drawdowns JOIN flows ON flow_date = price_date
WHERE drawdown <= -10
GROUP BY date_trunc('month', price_date)
