-- uses: trading_days
WITH days AS (
    SELECT day::DATE AS date_key
    FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS calendar(day)),
open_days AS (SELECT day FROM trading_days JOIN days ON day = date_key)
SELECT date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter, month(date_key)::INT AS month,
       week(date_key)::INT AS week_of_year, dayofweek(date_key)::INT AS day_of_week,
       dayofmonth(date_key)::INT AS day_of_month, dayofyear(date_key)::INT AS day_of_year,
       monthname(date_key) AS month_name, dayname(date_key) AS day_name, isodow(date_key) > 5 AS is_weekend,
       date_key IN (SELECT day FROM open_days) AS is_trading_day,
       dayofmonth(date_key + 1) = 1 AS is_month_end,
       quarter(date_key + 1) <> quarter(date_key) AS is_quarter_end,
       dayofyear(date_key + 1) = 1 AS is_year_end,
       (year(date_key) - if(month(date_key) < 4, 1, 0))::INT AS fiscal_year,
       ((quarter(date_key) + 2) % 4 + 1)::INT AS fiscal_quarter,
       ((month(date_key) + 8) % 12 + 1)::INT AS fiscal_month,
       earlier.day AS previous_trading_day, later.day AS next_trading_day,
       EXISTS (SELECT 1 FROM daily_prices WHERE price_date = date_key) AS has_prices
FROM days
ASOF LEFT JOIN open_days earlier ON earlier.day < date_key
ASOF LEFT JOIN open_days later ON later.day > date_key
