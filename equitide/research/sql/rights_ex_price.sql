-- uses: actions_with_prior_close
SELECT action_id, security_id, ex_date, prior_close, rights_price,
       CASE WHEN rights_ratio_from > 0 AND rights_ratio_to > 0
            THEN (prior_close::DOUBLE * rights_ratio_from + rights_price::DOUBLE * rights_ratio_to)
                 / (rights_ratio_from + rights_ratio_to) END AS terp,
       terp / prior_close::DOUBLE AS implied_factor
FROM actions_with_prior_close
WHERE action_type = 'RIGHTS'
