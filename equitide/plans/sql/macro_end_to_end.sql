-- uses: releases, ingest/macro_observations
WITH candidates AS (
    SELECT * FROM releases
    UNION ALL BY NAME
    SELECT *, received_at::DATE AS publication_date FROM macro_observations
    WHERE indicator_name <> '' AND indicator_date IS NOT NULL AND indicator_value IS NOT NULL),
winners AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY indicator_name, indicator_date, publication_date
        ORDER BY received_at DESC NULLS LAST, source_file DESC, indicator_value DESC) = 1)
SELECT indicator_name, indicator_date, publication_date, indicator_value,
       (row_number() OVER history)::INT AS release_number, lead(publication_date) OVER history AS superseded_on,
       received_at IS NOT NULL AS from_upload
FROM winners
WINDOW history AS (PARTITION BY indicator_name, indicator_date ORDER BY publication_date)
