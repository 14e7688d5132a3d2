-- uses: adjusted
SELECT security_id, price_date, close_price AS unadjusted_close, factor AS cumulative_factor,
       open_price::DOUBLE * factor AS adjusted_open, high_price::DOUBLE * factor AS adjusted_high,
       low_price::DOUBLE * factor AS adjusted_low, adj AS adjusted_close, adj_volume AS adjusted_volume
FROM adjusted
