WITH deliveries AS (
    SELECT load_timestamp::DATE AS load_date, price_date, coalesce(price_date <= load_date, false) AS is_sound
    FROM daily_prices),
marks AS (
    SELECT load_date, max(max(price_date) FILTER (is_sound)) OVER (ORDER BY load_date) AS mark_after
    FROM deliveries GROUP BY load_date),
runs AS (SELECT *, lag(mark_after) OVER (ORDER BY load_date) AS mark_before FROM marks)
SELECT load_date, mark_before, mark_after,
       count(*) FILTER (is_sound AND (mark_before IS NULL OR price_date > mark_before)) AS rows_loaded,
       count(*) FILTER (is_sound AND price_date <= mark_before) AS rows_skipped,
       count(*) FILTER (NOT is_sound) AS rows_rejected
FROM deliveries JOIN runs USING (load_date)
GROUP BY ALL
