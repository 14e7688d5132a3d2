-- uses: csv_cells
-- Where both names of an amount occur, the longer one sorts last and wins.
WITH typed AS (SELECT *, try_cast(number AS DECIMAL(18, 2)) AS amount FROM csv_cells WHERE feed = 'flows')
SELECT max(text) FILTER (name = 'security_id') AS security_id,
       max(day) FILTER (name = 'flow_date') AS flow_date,
       last(amount ORDER BY name) FILTER (name IN ('fii_buy', 'fii_buy_value')) AS fii_buy_value,
       last(amount ORDER BY name) FILTER (name IN ('fii_sell', 'fii_sell_value')) AS fii_sell_value,
       last(amount ORDER BY name) FILTER (name IN ('dii_buy', 'dii_buy_value')) AS dii_buy_value,
       last(amount ORDER BY name) FILTER (name IN ('dii_sell', 'dii_sell_value')) AS dii_sell_value,
       (fii_buy_value - fii_sell_value)::DECIMAL(18, 2) AS net_fii_flow,
       (dii_buy_value - dii_sell_value)::DECIMAL(18, 2) AS net_dii_flow,
       file_path AS source_file
FROM typed
GROUP BY file_path, line_number
