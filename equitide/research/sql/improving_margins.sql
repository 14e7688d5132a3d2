-- uses: ratios, master
WITH gains AS (
    SELECT security_id, reporting_period_end, ebitda_margin_pct, margin_4q_ago_pct,
           ebitda_margin_pct - margin_4q_ago_pct AS improvement
    FROM ratios SEMI JOIN master USING (security_id)
    WHERE reporting_period_end >= DATE '2023-01-01' AND improvement > 0)
SELECT row_number() OVER (ORDER BY improvement DESC, security_id, reporting_period_end)::INT AS rank_number, *
FROM gains
QUALIFY rank_number <= 20
