-- uses: dim_security_scd2
WITH spells AS (
    SELECT index_name, security_id, effective_date, coalesce(exit_date, DATE '9999-12-31') AS ends, weight
    FROM index_constituents WHERE ends > effective_date),
entries AS (
    SELECT DISTINCT index_name, security_id, effective_date AS entered FROM spells s
    WHERE NOT EXISTS (SELECT 1 FROM spells o
                      WHERE o.index_name = s.index_name AND o.security_id = s.security_id
                        AND o.effective_date < s.effective_date AND o.ends >= s.effective_date))
SELECT s.index_name, s.security_id, security_key, entered AS effective_date,
       nullif(max(ends), DATE '9999-12-31') AS exit_date,
       first(weight ORDER BY s.effective_date DESC, weight DESC NULLS LAST) AS weight,
       max(ends) = DATE '9999-12-31' AS is_current
FROM spells s
ASOF JOIN entries e ON e.index_name = s.index_name AND e.security_id = s.security_id AND entered <= s.effective_date
JOIN dim_security_scd2 d ON d.security_id = s.security_id AND d.is_current
GROUP BY s.index_name, s.security_id, security_key, entered
