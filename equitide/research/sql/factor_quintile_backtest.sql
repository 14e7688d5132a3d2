-- uses: adjusted
WITH month_ends AS (
    SELECT *, last_day(price_date) AS rebalance_date FROM adjusted
    QUALIFY row_number() OVER (PARTITION BY security_id, rebalance_date ORDER BY price_date DESC) = 1),
known AS (
    SELECT m.rebalance_date, m.security_id, coalesce(100 * (n.adj / m.adj - 1), 0) AS earning,
           (100 * net_income::DECIMAL(30, 2))::DOUBLE AS income,
           (100 * total_equity::DECIMAL(30, 2))::DOUBLE AS equity,
           (10000 * m.close_price::DECIMAL(30, 4))::DOUBLE
               * (100 * shares_outstanding::DECIMAL(30, 2))::DOUBLE AS market_value
    FROM month_ends m
    JOIN quarterly_financials f ON f.security_id = m.security_id AND f.publication_date <= m.price_date
    LEFT JOIN month_ends n ON n.security_id = m.security_id AND n.rebalance_date = last_day(m.rebalance_date + 1)
    QUALIFY row_number() OVER (
        PARTITION BY m.security_id, m.rebalance_date
        ORDER BY reporting_period_end DESC, publication_date DESC, f.row_id DESC) = 1),
scored AS (
    SELECT *, 'QUALITY' AS factor, income / equity AS score FROM known WHERE equity > 0
    UNION ALL
    SELECT *, 'VALUE', income / market_value FROM known WHERE market_value > 0),
placed AS (
    SELECT *, ceil(5 * row_number() OVER (PARTITION BY rebalance_date, factor ORDER BY score, security_id)
                   / count(*) OVER (PARTITION BY rebalance_date, factor))::INT AS quintile
    FROM scored WHERE score IS NOT NULL AND rebalance_date BETWEEN DATE '2019-01-31' AND DATE '2024-05-31')
SELECT rebalance_date, factor, quintile, count(*) AS holdings, avg(earning) AS mean_return_pct
FROM placed GROUP BY ALL
