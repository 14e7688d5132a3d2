-- uses: daily_prices_end_to_end, merged_actions, financials_end_to_end, ingest/financials_long_pivot, flows_end_to_end, macro_end_to_end, index_constituents_end_to_end
WITH published(table_name, day, from_upload, amount) AS (
    SELECT 'prices', price_date, from_upload, unadjusted_close::DOUBLE * (
        SELECT coalesce(product(adjustment_factor::DOUBLE), 1) FROM merged_actions a
        WHERE a.security_id = p.security_id AND ex_date > price_date AND adjustment_factor > 0)
    FROM daily_prices_end_to_end p
    UNION ALL
    SELECT 'financials', reporting_period_end, from_upload, revenue FROM financials_end_to_end
    UNION ALL
    SELECT 'financials', reporting_period_end, true, revenue
    FROM financials_long_pivot
    ANTI JOIN financials_end_to_end USING (security_id, reporting_period_end, publication_date)
    SEMI JOIN master USING (security_id)
    WHERE reporting_period_end BETWEEN DATE '1990-01-01' AND least(DATE '2024-07-31', publication_date)
    UNION ALL
    SELECT 'flows', flow_date, from_upload, net_fii_flow FROM flows_end_to_end
    UNION ALL
    SELECT 'macro', indicator_date, from_upload, indicator_value FROM macro_end_to_end
    UNION ALL
    SELECT 'constituents', effective_date, from_upload, NULL FROM index_constituents_end_to_end)
SELECT table_name, date_trunc('month', day)::DATE AS month_start, count(*) AS row_count,
       count(*) FILTER (from_upload) AS upload_rows, fsum(amount) AS value_sum
FROM published GROUP BY ALL
