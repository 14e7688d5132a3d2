-- uses: dim_date_build
SELECT fiscal_year, count(*) AS days, count(*) FILTER (is_trading_day) AS trading_days,
       count(*) FILTER (is_trading_day AND has_prices) AS priced_trading_days,
       count(*) FILTER (NOT is_trading_day AND has_prices) AS priced_days_off
FROM dim_date_build
GROUP BY ROLLUP (fiscal_year)
