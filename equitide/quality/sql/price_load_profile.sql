SELECT count(*) AS total_records, count(DISTINCT security_id) AS securities,
       count(DISTINCT price_date) AS trading_days, min(price_date) AS earliest_date, max(price_date) AS latest_date,
       count(*) FILTER (close_price IS NULL) AS null_prices,
       count(*) FILTER (close_price <= 0) AS non_positive_prices,
       count(*) FILTER (greatest(open_price, high_price, low_price, close_price) > 1000000) AS extreme_prices,
       count(*) FILTER (volume < 0) AS negative_volume,
       count(*) FILTER (high_price < low_price) AS high_below_low,
       count(*) FILTER (close_price < low_price OR close_price > high_price) AS close_outside_range,
       count(*) FILTER (price_date > DATE '2024-06-30') AS future_dates,
       count(*) FILTER (price_date < DATE '2000-01-01') AS old_dates
FROM daily_prices
