-- uses: prices, actions, master, uploaded_prices, price_verdicts
WITH candidates AS (
    SELECT security_id, price_date, close_price, NULL::TIMESTAMP AS received_at FROM prices
    UNION ALL
    SELECT security_id, price_date, close_price, received_at
    FROM uploaded_prices JOIN price_verdicts USING (file_path) WHERE is_valid),
winners AS (
    SELECT security_id, price_date, close_price AS unadjusted_close, received_at IS NOT NULL AS from_upload
    FROM candidates SEMI JOIN master USING (security_id)
    QUALIFY row_number() OVER (
        PARTITION BY security_id, price_date ORDER BY received_at DESC NULLS LAST, close_price DESC) = 1),
closes AS (
    SELECT *, unadjusted_close::DOUBLE * (
        SELECT coalesce(product(adjustment_factor::DOUBLE), 1) FROM actions a
        WHERE a.security_id = w.security_id AND ex_date > price_date AND adjustment_factor > 0) AS close_price
    FROM winners w)
SELECT security_id, price_date, unadjusted_close, close_price,
       100 * (close_price / lag(close_price) OVER history - 1) AS return_1d_pct,
       100 * (close_price / lag(close_price, 21) OVER history - 1) AS return_1m_pct, from_upload
FROM closes
WINDOW history AS (PARTITION BY security_id ORDER BY price_date)
