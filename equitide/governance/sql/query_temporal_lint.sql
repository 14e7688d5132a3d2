-- uses: logged_sql
SELECT query_id,
       list_sort(list_distinct([
           CASE WHEN 'fact_quarterly_financials' IN tables AND NOT regexp_matches(text, 'publication_date|as_of_date')
                  OR 'vault_financials' IN tables AND NOT regexp_matches(text, 'publication_date|valid_from|valid_to')
                  OR 'dim_security' IN tables AND NOT regexp_matches(text, 'valid_from|valid_to')
                  OR 'dim_index_constituents' IN tables AND NOT regexp_matches(text, 'effective_date|exit_date')
                THEN 'MISSING_FILTER' END,
           CASE WHEN list_has_all(tables, ['fact_daily_prices', 'fact_quarterly_financials'])
                 AND NOT regexp_matches(text, 'publication_date\s*<=\s*(\w+\.)?price_date')
                THEN 'UNALIGNED_JOIN' END,
           CASE WHEN list_max([try_cast(piece AS DATE) FOR piece IN string_split(text, '''')[2:-2]
                               IF regexp_full_match(piece, '\d{4}-\d{2}-\d{2}')]) > as_of_date
                THEN 'FUTURE_DATE' END])) AS errors,
       list_sort(list_distinct([
           CASE WHEN 'dim_index_constituents' IN tables
                 AND list_has_any(tables, ['fact_quarterly_financials', 'vault_financials', 'dim_security'])
                 AND NOT regexp_matches(text, 'effective_date\s*<=|exit_date\s*>') THEN 'MEMBERSHIP_DATES' END,
           CASE WHEN regexp_matches(text, 'lead\s*\(') THEN 'LEAD' END,
           CASE WHEN regexp_matches(text, 'rows\s+between[^\n]*following') THEN 'FOLLOWING' END,
           CASE WHEN regexp_matches(text, 'current_date|now\(\)') AND as_of_date < query_timestamp::DATE
                THEN 'CURRENT_DATE' END])) AS warnings,
       len(errors) = 0 AS is_valid
FROM logged_sql
