-- uses: changes
WITH log_returns AS (
    SELECT security_id, price_date, ln(adj / lag(adj) OVER (PARTITION BY security_id ORDER BY price_date)) AS own
    FROM changes WHERE price_date <= DATE '2024-06-30'),
paired AS (
    SELECT *, avg(own) OVER (PARTITION BY price_date) AS market FROM log_returns WHERE own IS NOT NULL)
SELECT security_id, count(*) AS return_count,
       covar_samp(own, market) / nullif(var_samp(market), 0) AS beta,
       stddev_samp(own) AS volatility,
       100 * (exp(252 * avg(own)) - 1) AS annualized_return_pct
FROM paired
GROUP BY security_id
HAVING count(*) >= 60
