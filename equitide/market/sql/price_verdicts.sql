-- uses: csv_files, uploaded_prices
-- The gate's verdict on every price file.
WITH faults AS (
    SELECT file_path, list_sort(list_distinct(flatten(list([
        CASE WHEN list_count([security_id, price_date::TEXT, open_price::TEXT, high_price::TEXT,
                              low_price::TEXT, close_price::TEXT, volume::TEXT]) < 7 THEN 'NULL_FIELD' END,
        CASE WHEN price_date > DATE '2024-07-31' THEN 'FUTURE_DATE' END,
        CASE WHEN price_date < DATE '2000-01-01' THEN 'OLD_DATE' END,
        CASE WHEN least(open_price, high_price, low_price, close_price) <= 0 THEN 'NON_POSITIVE' END,
        CASE WHEN greatest(open_price, high_price, low_price, close_price) > 1000000 THEN 'EXTREME_PRICE' END,
        CASE WHEN high_price < low_price THEN 'HIGH_BELOW_LOW' END,
        CASE WHEN close_price < low_price OR close_price > high_price THEN 'CLOSE_OUTSIDE_RANGE' END])))) AS codes
    FROM uploaded_prices GROUP BY file_path),
keyed AS (SELECT * FROM uploaded_prices WHERE security_id IS NOT NULL AND price_date IS NOT NULL),
repeats AS (
    SELECT file_path, count(*) - count(DISTINCT (security_id, price_date)) AS extra FROM keyed GROUP BY file_path),
jumps AS (
    SELECT file_path, count(*) FILTER (2 * abs(close_price - previous) > previous) AS jump_count
    FROM (SELECT *, lag(close_price::DECIMAL(28, 4)) OVER (
                        PARTITION BY file_path, security_id ORDER BY price_date, close_price) AS previous
          FROM keyed WHERE close_price > 0)
    GROUP BY file_path),
files AS (
    SELECT *, list_has_all(header, ['security_id', 'price_date', 'open', 'high', 'low', 'close', 'volume']) AS complete
    FROM csv_files WHERE feed = 'prices')
SELECT file_path, len(lines) AS record_count,
       if(complete, coalesce(codes, []), ['MISSING_COLUMNS']) AS errors,
       if(complete, coalesce(extra, 0), 0) AS duplicate_rows,
       if(complete, coalesce(jump_count, 0), 0) AS price_jumps,
       len(errors) = 0 AS is_valid
FROM files LEFT JOIN faults USING (file_path) LEFT JOIN repeats USING (file_path) LEFT JOIN jumps USING (file_path)
