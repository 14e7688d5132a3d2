-- The last notice of each corporate action.
SELECT * FROM corporate_actions
QUALIFY row_number() OVER (PARTITION BY security_id, action_type, ex_date ORDER BY action_id DESC) = 1
