-- uses: flows, master, uploads, ingest/daily_flows_etl
WITH candidates AS (
    SELECT * FROM flows
    UNION ALL BY NAME
    SELECT staged.* EXCLUDE (net_fii_flow, net_dii_flow), received_at
    FROM daily_flows_etl staged JOIN uploads ON file_path = source_file WHERE flow_date IS NOT NULL)
SELECT security_id, flow_date, fii_buy_value, fii_sell_value, dii_buy_value, dii_sell_value,
       (fii_buy_value - fii_sell_value)::DECIMAL(18, 2) AS net_fii_flow,
       (dii_buy_value - dii_sell_value)::DECIMAL(18, 2) AS net_dii_flow,
       (net_fii_flow + net_dii_flow)::DECIMAL(18, 2) AS total_institutional_flow,
       received_at IS NOT NULL AS from_upload
FROM candidates SEMI JOIN master USING (security_id)
QUALIFY row_number() OVER (
    PARTITION BY security_id, flow_date
    ORDER BY received_at DESC NULLS LAST, fii_buy_value DESC NULLS LAST, fii_sell_value DESC NULLS LAST,
             dii_buy_value DESC NULLS LAST, dii_sell_value DESC NULLS LAST) = 1
