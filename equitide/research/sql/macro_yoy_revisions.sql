-- uses: releases
WITH prints AS (
    SELECT indicator_name, indicator_date, count(DISTINCT publication_date) AS release_count,
           first(indicator_value ORDER BY publication_date, indicator_value DESC) AS first_print,
           first(indicator_value ORDER BY publication_date DESC, indicator_value DESC) AS latest_print
    FROM releases WHERE frequency = 'MONTHLY' GROUP BY ALL)
SELECT p.*, (p.latest_print - p.first_print)::DECIMAL(18, 4) AS revision,
       CASE WHEN b.latest_print > 0 THEN 100 * (p.latest_print::DOUBLE / b.latest_print::DOUBLE - 1) END AS yoy_pct,
       CASE WHEN b.first_print > 0 THEN 100 * (p.first_print::DOUBLE / b.first_print::DOUBLE - 1) END
           AS first_print_yoy_pct
FROM prints p
LEFT JOIN prints b ON b.indicator_name = p.indicator_name AND b.indicator_date = p.indicator_date - INTERVAL 12 MONTH
