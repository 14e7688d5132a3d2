-- uses: actions, prices
-- Every action with the last close before its ex-date.
SELECT a.*, p.close_price AS prior_close
FROM actions a ASOF LEFT JOIN prices p ON p.security_id = a.security_id AND p.price_date < a.ex_date
