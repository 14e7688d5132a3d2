-- uses: prices, master, merged_actions
SELECT p.security_id, price_date, p.close_price AS unadjusted_close,
       coalesce(product(adjustment_factor::DOUBLE), 1) AS cumulative_factor,
       p.close_price::DOUBLE * cumulative_factor AS close_price, count(a.received_at) AS uploaded_actions
FROM prices p
SEMI JOIN master USING (security_id)
LEFT JOIN merged_actions a ON a.security_id = p.security_id AND ex_date > price_date AND adjustment_factor > 0
GROUP BY p.security_id, price_date, p.close_price
