SELECT table_id, schema_name, table_name, table_type, coalesce(list_count(column_list), 0)::INT AS column_count,
       row_count_estimate AS old_estimate,
       CASE source_table
           WHEN 'daily_prices' THEN (SELECT count(*) FROM daily_prices)
           WHEN 'quarterly_financials' THEN (SELECT count(*) FROM quarterly_financials)
           WHEN 'institutional_flows' THEN (SELECT count(*) FROM institutional_flows)
           WHEN 'corporate_actions' THEN (SELECT count(*) FROM corporate_actions)
           WHEN 'security_master' THEN (SELECT count(*) FROM security_master)
           WHEN 'index_constituents' THEN (SELECT count(*) FROM index_constituents)
       END AS new_estimate
FROM metadata_registry WHERE is_queryable
