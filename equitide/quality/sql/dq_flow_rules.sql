WITH marked AS (
    SELECT *, security_id IS NULL OR flow_date IS NULL AS lacks_key,
           count(*) OVER (PARTITION BY security_id, flow_date) AS copies,
           EXISTS (SELECT 1 FROM security_master m WHERE m.security_id = f.security_id) AS is_known
    FROM institutional_flows f),
counted AS (
    SELECT unnest(['NullKey', 'NegativeSide', 'MissingSide', 'ReferentialIntegrity', 'DuplicateCheck']) AS rule_name,
           unnest(['FAIL', 'FAIL', 'WARNING', 'FAIL', 'WARNING']) AS severity,
           unnest([count(*) FILTER (lacks_key),
                   count(*) FILTER (least(fii_buy_value, fii_sell_value, dii_buy_value, dii_sell_value,
                                          retail_buy_value, retail_sell_value) < 0),
                   count(*) FILTER (1 IN (list_count([fii_buy_value, fii_sell_value]),
                                          list_count([dii_buy_value, dii_sell_value]),
                                          list_count([retail_buy_value, retail_sell_value]))),
                   count(*) FILTER (NOT is_known),
                   count(*) FILTER (NOT lacks_key AND copies > 1)]) AS failed_count,
           count(*) AS total_count
    FROM marked)
SELECT rule_name, if(failed_count = 0, 'PASS', severity) AS status, failed_count, total_count FROM counted
