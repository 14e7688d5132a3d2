-- uses: adjusted
WITH month_ends AS (
    SELECT security_id, last_day(price_date) AS rebalance_date, adj,
           adj / lag(adj, 126) OVER (PARTITION BY security_id ORDER BY price_date) AS momentum
    FROM adjusted
    QUALIFY price_date = max(price_date) OVER (PARTITION BY security_id, last_day(price_date))),
held AS (
    SELECT * FROM month_ends m
    WHERE momentum IS NOT NULL AND rebalance_date BETWEEN DATE '2019-01-31' AND DATE '2024-05-31'
      AND EXISTS (SELECT 1 FROM index_constituents c
                  WHERE c.security_id = m.security_id AND c.index_name = 'APEX_BROAD'
                    AND c.effective_date <= rebalance_date
                    AND (c.exit_date IS NULL OR c.exit_date > rebalance_date))
    QUALIFY row_number() OVER (PARTITION BY rebalance_date ORDER BY momentum DESC, security_id) <= 20),
months AS (
    SELECT h.rebalance_date, count(*)::INT AS holdings,
           avg(coalesce(100 * (n.adj / h.adj - 1), 0)) AS portfolio_return_pct
    FROM held h
    LEFT JOIN month_ends n ON n.security_id = h.security_id AND n.rebalance_date = last_day(h.rebalance_date + 1)
    GROUP BY h.rebalance_date)
SELECT *, product(1 + portfolio_return_pct / 100) OVER (ORDER BY rebalance_date) AS growth FROM months
