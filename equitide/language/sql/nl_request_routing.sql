SELECT query_id,
       CASE WHEN regexp_matches(text, 'constituents|members') AND regexp_matches(text, 'apex\w+') THEN 'CONSTITUENTS'
            WHEN contains(text, 'revenue') AND regexp_matches(text, 'for|of') THEN 'REVENUE'
            WHEN regexp_matches(text, '(stocks|companies) with') THEN 'SCREEN'
            ELSE 'UNSUPPORTED' END AS route,
       CASE WHEN route = 'CONSTITUENTS' THEN upper(regexp_extract(text, 'apex\w+')) END AS index_name,
       if(route = 'SCREEN', list_sort(list_distinct([
           CASE WHEN regexp_matches(text, 'high roe|roe >') THEN 'HIGH_ROE' END,
           CASE WHEN regexp_matches(text, 'positive momentum|6 month return') THEN 'MOMENTUM' END,
           CASE WHEN contains(text, 'improving margin') THEN 'IMPROVING_MARGIN' END])), []) AS criteria,
       CASE WHEN regexp_matches(text, 'show me|find|list|get') THEN 'FILTER_AND_RANK'
            WHEN regexp_matches(text, 'total|average|sum|count') THEN 'AGGREGATE'
            WHEN regexp_matches(text, 'compare|versus|vs') THEN 'COMPARE'
            WHEN regexp_matches(text, 'trend|over time|historical') THEN 'TREND' END AS intent
FROM (SELECT query_id, lower(nl_query) AS text FROM query_audit_log WHERE nl_query IS NOT NULL)
