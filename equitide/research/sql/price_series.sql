-- uses: adjusted, master
WITH bars AS (
    SELECT *, unnest(['ADJUSTED', 'UNADJUSTED']) AS basis, unnest([factor, 1.0]) AS f
    FROM adjusted SEMI JOIN master USING (security_id)
    WHERE price_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30')
SELECT security_id, basis, price_date,
       open_price::DOUBLE * f AS open_price, high_price::DOUBLE * f AS high_price,
       low_price::DOUBLE * f AS low_price, close_price::DOUBLE * f AS close_price, volume / f AS volume
FROM bars
