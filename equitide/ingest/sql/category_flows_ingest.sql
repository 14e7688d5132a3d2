-- uses: json_elements
WITH typed AS (
    SELECT file_path, received_at::DATE AS flow_date, upper(trim(element ->> 'category', ' ')) AS category,
           coalesce(try_cast((element -> 'buyValue')::TEXT AS DECIMAL(18, 2)), 0) AS buy,
           coalesce(try_cast((element -> 'sellValue')::TEXT AS DECIMAL(18, 2)), 0) AS sell,
           coalesce(try_cast((element -> 'netValue')::TEXT AS DECIMAL(18, 2)), 0) AS net
    FROM json_elements WHERE feed = 'category_flows')
SELECT file_path, flow_date,
       sum(buy) FILTER (category = 'FII')::DECIMAL(18, 2) AS fii_buy_value,
       sum(sell) FILTER (category = 'FII')::DECIMAL(18, 2) AS fii_sell_value,
       sum(buy - sell) FILTER (category = 'FII')::DECIMAL(18, 2) AS net_fii_flow,
       sum(buy) FILTER (category = 'DII')::DECIMAL(18, 2) AS dii_buy_value,
       sum(sell) FILTER (category = 'DII')::DECIMAL(18, 2) AS dii_sell_value,
       sum(buy - sell) FILTER (category = 'DII')::DECIMAL(18, 2) AS net_dii_flow,
       count(*) FILTER (category IN ('FII', 'DII') AND net <> buy - sell) AS mismatch_count,
       fii_buy_value IS NULL OR dii_buy_value IS NULL AS has_missing_side
FROM typed
GROUP BY file_path, flow_date
