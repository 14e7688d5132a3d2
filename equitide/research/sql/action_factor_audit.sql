-- uses: actions_with_prior_close
SELECT action_id, security_id, action_type, ex_date, prior_close,
       CASE action_type
           WHEN 'SPLIT' THEN split_ratio_from / nullif(split_ratio_to, 0)
           WHEN 'BONUS' THEN bonus_ratio_from / nullif(bonus_ratio_from + bonus_ratio_to, 0)
           WHEN 'DIVIDEND' THEN (prior_close - dividend_amount)::DOUBLE / prior_close::DOUBLE
           ELSE 1
       END::DOUBLE AS computed_factor,
       adjustment_factor AS stated_factor,
       coalesce(abs(round(computed_factor - adjustment_factor::DOUBLE, 10)) <= 0.01, false) AS agrees,
       CASE action_type
           WHEN 'SPLIT' THEN split_ratio_from || ':' || split_ratio_to
           WHEN 'BONUS' THEN bonus_ratio_from || ':' || bonus_ratio_to
           WHEN 'DIVIDEND' THEN 'Rs ' || dividend_amount
           ELSE details
       END AS action_details
FROM actions_with_prior_close
