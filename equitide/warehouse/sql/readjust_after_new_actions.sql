-- uses: adjusted
WITH old_actions AS (
    SELECT * FROM corporate_actions WHERE load_timestamp < TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY security_id, action_type, ex_date ORDER BY action_id DESC) = 1),
compared AS (
    SELECT security_id, price_date,
           (SELECT coalesce(product(adjustment_factor::DOUBLE), 1) FROM old_actions a
            WHERE a.security_id = p.security_id AND ex_date > price_date AND adjustment_factor > 0) AS old_factor,
           factor AS new_factor, adj AS adjusted_close
    FROM adjusted p)
SELECT * FROM compared WHERE abs(new_factor - old_factor) > 1e-9 * old_factor
