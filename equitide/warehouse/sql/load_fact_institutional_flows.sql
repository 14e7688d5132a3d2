-- uses: flows, master
SELECT security_id, flow_date,
       fii_buy_value, fii_sell_value, (fii_buy_value - fii_sell_value)::DECIMAL(18, 2) AS net_fii_flow,
       dii_buy_value, dii_sell_value, (dii_buy_value - dii_sell_value)::DECIMAL(18, 2) AS net_dii_flow,
       (retail_buy_value - retail_sell_value)::DECIMAL(18, 2) AS net_retail_flow,
       (net_fii_flow + net_dii_flow)::DECIMAL(18, 2) AS total_institutional_flow
FROM flows SEMI JOIN master USING (security_id)
