-- uses: adjusted, actions
SELECT d.security_id, d.ex_date, b.price_date AS before_date, a.price_date AS after_date, d.action_count,
       a.close_price::DOUBLE / b.close_price::DOUBLE AS raw_ratio, a.adj / b.adj AS adjusted_ratio,
       b.factor / a.factor AS applied_factor, round(adjusted_ratio, 8) NOT BETWEEN 0.8 AND 1.2 AS is_suspect
FROM (SELECT security_id, ex_date, count(*) AS action_count FROM actions GROUP BY ALL) d
ASOF JOIN adjusted b ON b.security_id = d.security_id AND b.price_date < d.ex_date
ASOF JOIN adjusted a ON a.security_id = d.security_id AND a.price_date >= d.ex_date
