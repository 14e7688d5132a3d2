-- uses: master
SELECT as_of_date, security_id, security_name, listing_date, delisting_date, delisting_reason,
       delisting_date IS NOT NULL AS later_delisted
FROM (SELECT make_date(year, 1, 1) AS as_of_date FROM range(2020, 2025) AS years(year))
JOIN master ON listing_date <= as_of_date AND (delisting_date IS NULL OR delisting_date > as_of_date)
