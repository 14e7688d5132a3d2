-- uses: releases
-- The release of each indicator that was known on each price date.
SELECT d.price_date, r.indicator_name,
       max({'period': r.indicator_date, 'published': r.publication_date, 'value': r.indicator_value}) AS known
FROM (SELECT DISTINCT price_date FROM daily_prices) d
JOIN releases r ON r.publication_date <= d.price_date
GROUP BY ALL
