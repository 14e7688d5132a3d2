SELECT row_id, rule_name, if(rule_name IN ('ExtremeValue', 'NegativeBalance'), 'WARNING', 'FAIL') AS status,
       security_id, reporting_period_end
FROM (
    SELECT *, unnest([
        CASE WHEN 100 * abs(total_assets::DECIMAL(28, 2) - total_liabilities - total_equity) > abs(total_assets)
             THEN 'BalanceSheetBalance' END,
        CASE WHEN publication_date < reporting_period_end THEN 'PublicationOrder' END,
        CASE WHEN reporting_period_end NOT BETWEEN DATE '1990-01-01' AND DATE '2024-06-30' THEN 'PeriodBounds' END,
        CASE WHEN revenue < 0 OR revenue > 1000000000000 THEN 'RangeCheck' END,
        CASE WHEN greatest(abs(revenue), abs(ebitda), abs(net_income), abs(total_assets), abs(total_equity))
                  > 1000000000000 THEN 'ExtremeValue' END,
        CASE WHEN least(total_assets, total_equity) < 0 THEN 'NegativeBalance' END]) AS rule_name
    FROM quarterly_financials)
WHERE rule_name IS NOT NULL
