-- uses: trading_days
WITH days AS (
    SELECT calendar.day::DATE AS date_key, usual.day IS NOT NULL AS was_open,
           CASE WHEN date_key::TEXT IN ('2023-10-02', '2024-03-09', '2024-03-25') THEN true
                WHEN date_key::TEXT IN ('2021-03-17', '2022-04-21', '2023-11-09', '2024-10-31', '2024-11-01') THEN false
                ELSE was_open END AS is_trading_day
    FROM generate_series(DATE '2000-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN trading_days usual ON usual.day = calendar.day),
open_days AS (SELECT date_key AS day FROM days WHERE is_trading_day),
priced AS (SELECT price_date, count(DISTINCT security_id) AS n FROM daily_prices WHERE close_price > 0 GROUP BY ALL)
SELECT date_key, is_trading_day, is_trading_day <> was_open AS is_changed,
       earlier.day AS previous_trading_day, later.day AS next_trading_day, coalesce(n, 0) AS securities_priced,
       CASE WHEN date_key NOT BETWEEN DATE '2019-01-01' AND DATE '2024-06-28' THEN NULL
            WHEN is_trading_day AND securities_priced = 0 THEN 'NO_PRICES'
            WHEN NOT is_trading_day AND securities_priced > 0 THEN 'PRICES_ON_DAY_OFF' END AS mismatch
FROM days
ASOF LEFT JOIN open_days earlier ON earlier.day < date_key
ASOF LEFT JOIN open_days later ON later.day > date_key
LEFT JOIN priced ON price_date = date_key
