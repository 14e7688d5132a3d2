-- Weekdays other than the three national holidays, from 2000 to 2030.
SELECT day::DATE AS day
FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS calendar(day)
WHERE isodow(day) <= 5 AND strftime(day, '%m-%d') NOT IN ('01-26', '08-15', '10-02')
