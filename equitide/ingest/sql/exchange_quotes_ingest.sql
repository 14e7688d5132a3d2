-- uses: json_elements
-- A member is cast from its JSON text, so that quoted digits do not pass as a number.
SELECT element ->> 'symbol' AS security_id, received_at::DATE AS price_date,
       coalesce(try_cast((element -> 'open')::TEXT AS DECIMAL(18, 4)), 0) AS open_price,
       coalesce(try_cast((element -> 'dayHigh')::TEXT AS DECIMAL(18, 4)), 0) AS high_price,
       coalesce(try_cast((element -> 'dayLow')::TEXT AS DECIMAL(18, 4)), 0) AS low_price,
       coalesce(try_cast((element -> 'lastPrice')::TEXT AS DECIMAL(18, 4)), 0) AS close_price,
       coalesce(trunc(try_cast((element -> 'totalTradedVolume')::TEXT AS DECIMAL(38, 18))), 0)::BIGINT AS volume,
       coalesce(try_cast((element -> 'totalTradedValue')::TEXT AS DECIMAL(18, 2)), 0) AS turnover,
       file_path AS source_file
FROM json_elements
WHERE feed = 'quotes' AND security_id <> ''
QUALIFY row_number() OVER (PARTITION BY security_id, price_date ORDER BY received_at, file_path, position) = 1
