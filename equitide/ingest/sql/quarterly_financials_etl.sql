-- uses: uploaded_statements
SELECT * EXCLUDE (file_path, received_at, line_number),
       md5(concat(revenue, '|', ebitda, '|', net_income, '|', total_assets, '|', total_liabilities, '|', total_equity))
           AS hash_diff,
       coalesce(100 * abs(total_assets::DECIMAL(28, 2) - total_liabilities - total_equity) > abs(total_assets), false)
           AS is_imbalanced,
       file_path AS source_file
FROM uploaded_statements
WHERE file_path NOT IN (
    SELECT file_path FROM uploaded_statements
    WHERE security_id IS NULL OR (publication_date >= reporting_period_end) IS NOT TRUE)
