-- uses: prices, actions
-- Prices with the product of all later positive factors.
SELECT p.*, f.factor, p.close_price::DOUBLE * f.factor AS adj, p.volume / f.factor AS adj_volume
FROM prices p
JOIN (
    SELECT p.row_id,
           coalesce(product(a.adjustment_factor::DOUBLE ORDER BY a.ex_date DESC, a.action_type), 1) AS factor
    FROM prices p
    LEFT JOIN actions a
      ON a.security_id = p.security_id AND a.ex_date > p.price_date AND a.adjustment_factor > 0
    GROUP BY p.row_id) f USING (row_id)
