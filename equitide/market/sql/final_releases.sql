-- uses: releases
-- The latest revision of each indicator and date.
SELECT * FROM releases
QUALIFY row_number() OVER (
    PARTITION BY indicator_name, indicator_date ORDER BY publication_date DESC, indicator_value DESC) = 1
