WITH quarter_ends AS (
    SELECT next_start::DATE - 1 AS as_of_date
    FROM generate_series(DATE '2019-04-01', DATE '2024-07-01', INTERVAL 3 MONTH) AS starts(next_start)),
members AS (
    SELECT as_of_date, index_name, security_id, min(effective_date) AS effective_date
    FROM quarter_ends
    JOIN index_constituents ON effective_date <= as_of_date AND (exit_date IS NULL OR exit_date > as_of_date)
    GROUP BY ALL)
SELECT as_of_date, index_name, c.security_id, security_name, sector, effective_date
FROM members c JOIN security_master s ON s.security_id = c.security_id AND s.snapshot_date <= as_of_date
QUALIFY row_number() OVER (
    PARTITION BY as_of_date, index_name, c.security_id ORDER BY snapshot_date DESC, row_id DESC) = 1
