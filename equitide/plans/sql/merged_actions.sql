-- uses: actions, uploads, ingest/corporate_actions_etl
-- The corporate actions after the usable uploads have added to or replaced them.
SELECT * FROM (
    SELECT * FROM actions
    UNION ALL BY NAME
    SELECT staged.*, received_at FROM corporate_actions_etl staged JOIN uploads ON file_path = source_file
    WHERE security_id IS NOT NULL AND action_type IS NOT NULL AND ex_date IS NOT NULL AND adjustment_factor > 0)
QUALIFY row_number() OVER (
    PARTITION BY security_id, action_type, ex_date ORDER BY received_at DESC NULLS LAST, adjustment_factor DESC) = 1
