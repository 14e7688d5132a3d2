-- uses: changes
WITH weighted AS (
    SELECT index_name, price_date, change, weight::DOUBLE AS share
    FROM changes p
    JOIN index_constituents c ON c.security_id = p.security_id AND effective_date <= price_date
     AND (exit_date IS NULL OR price_date < exit_date)
    WHERE price_date <= DATE '2024-06-30' AND abs(change) <= 0.500000001
    QUALIFY row_number() OVER (
        PARTITION BY index_name, p.security_id, price_date ORDER BY effective_date DESC, weight DESC NULLS LAST) = 1),
days AS (
    SELECT index_name, price_date, count(*) AS member_count, 100 * sum(share * change) / sum(share) AS return_pct
    FROM weighted WHERE share > 0 GROUP BY ALL)
SELECT *, 100 * product(1 + return_pct / 100) OVER (PARTITION BY index_name ORDER BY price_date) AS index_level
FROM days
