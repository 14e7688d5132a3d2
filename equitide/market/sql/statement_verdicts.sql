-- uses: csv_files, uploaded_statements
-- The gate's verdict on every statement file.
WITH faults AS (
    SELECT file_path,
           list_sort(list_distinct(flatten(list([
               CASE WHEN NOT is_keyed THEN 'NULL_KEY' END,
               CASE WHEN reporting_period_end > DATE '2024-07-31' THEN 'FUTURE_PERIOD' END,
               CASE WHEN reporting_period_end < DATE '1990-01-01' THEN 'OLD_PERIOD' END,
               CASE WHEN publication_date < reporting_period_end THEN 'PUBLISHED_EARLY' END])))) AS codes,
           count(*) FILTER (100 * abs(total_assets::DECIMAL(28, 2) - total_liabilities - total_equity)
                            > abs(total_assets)) AS imbalanced,
           count(*) FILTER (greatest(abs(revenue), abs(ebitda), abs(net_income), abs(total_assets),
                                     abs(total_equity)) > 1000000000000) AS extreme,
           count(*) FILTER (least(total_assets, total_equity) < 0) AS negative,
           count(*) FILTER (is_keyed)
               - count(DISTINCT (security_id, reporting_period_end, publication_date)) FILTER (is_keyed) AS extra
    FROM (SELECT *, security_id IS NOT NULL AND reporting_period_end IS NOT NULL
                    AND publication_date IS NOT NULL AS is_keyed
          FROM uploaded_statements)
    GROUP BY file_path),
files AS (
    SELECT *, list_has_all(header, ['security_id', 'reporting_period_end', 'publication_date', 'revenue',
                                    'ebitda', 'net_income', 'total_assets', 'total_equity']) AS complete
    FROM csv_files WHERE feed = 'financials')
SELECT file_path, len(lines) AS record_count,
       if(complete, coalesce(codes, []), ['MISSING_COLUMNS']) AS errors,
       if(complete, coalesce(imbalanced, 0), 0) AS imbalanced_rows,
       if(complete, coalesce(extreme, 0), 0) AS extreme_rows,
       if(complete, coalesce(negative, 0), 0) AS negative_rows,
       if(complete, coalesce(extra, 0), 0) AS duplicate_rows,
       len(errors) = 0 AS is_valid
FROM files LEFT JOIN faults USING (file_path)
