-- uses: macro_observations
SELECT * EXCLUDE (received_at)
FROM macro_observations
WHERE indicator_name IS NOT NULL AND indicator_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY indicator_name, indicator_date
    ORDER BY received_at DESC, source_file DESC, indicator_value DESC NULLS LAST, data_source DESC NULLS LAST) = 1
