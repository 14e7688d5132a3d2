WITH sequenced AS (
    SELECT *, count(*) OVER (PARTITION BY source_file, security_id, price_date) AS copies,
           price_date - lag(price_date) OVER series AS gap,
           lag(close_price::DECIMAL(28, 4)) OVER series AS previous,
           security_id IS NOT NULL AND price_date IS NOT NULL AS is_keyed,
           EXISTS (SELECT 1 FROM corporate_actions a
                   WHERE a.security_id = p.security_id AND ex_date = price_date) AS is_ex_date
    FROM daily_prices p
    WINDOW series AS (PARTITION BY source_file, security_id, price_date IS NULL ORDER BY price_date, row_id)),
counted AS (
    SELECT source_file,
           unnest(['RequiredColumns', 'NullCheck', 'PositiveValue', 'DuplicateCheck', 'DateGap', 'PriceChange'])
               AS rule_name,
           unnest([0,
                   bool_or(security_id IS NULL)::INT + bool_or(price_date IS NULL)::INT
                       + bool_or(close_price IS NULL)::INT,
                   (count(*) FILTER (close_price <= 0) > 0)::INT + (count(*) FILTER (volume <= 0) > 0)::INT,
                   count(*) FILTER (is_keyed AND copies > 1),
                   count(*) FILTER (is_keyed AND gap > 5),
                   count(*) FILTER (is_keyed AND previous > 0 AND 2 * abs(close_price - previous) > previous
                                    AND NOT is_ex_date)]) AS failed_count,
           unnest([3, 3, 2, count(*), count(*), count(*)]) AS total_count
    FROM sequenced GROUP BY source_file)
SELECT source_file, rule_name,
       CASE WHEN failed_count = 0 THEN 'PASS' WHEN rule_name = 'DateGap' THEN 'WARNING' ELSE 'FAIL' END AS status,
       failed_count, total_count,
       round(100 * avg((failed_count = 0)::INT) OVER (PARTITION BY source_file), 2) AS pass_rate
FROM counted
