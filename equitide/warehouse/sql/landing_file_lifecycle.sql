WITH files AS (
    SELECT DISTINCT file_path, string_split(file_path, '/')[1] AS zone, string_split(file_path, '/')[2] AS feed,
           strlen(body) AS bytes, (DATE '2024-07-31' - received_at::DATE)::INT AS age
    FROM landing_files)
SELECT zone, feed,
       CASE WHEN zone = 'raw' AND age >= 90 OR zone = 'quarantine' AND age >= 30 THEN 'ARCHIVE'
            WHEN zone = 'processed' AND age >= 180 THEN 'DELETE'
            ELSE 'KEEP' END AS action,
       count(*) AS file_count, sum(bytes)::BIGINT AS total_bytes, max(age) AS oldest_age_days
FROM files
GROUP BY ALL
