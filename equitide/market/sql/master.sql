-- Each security's latest master row.
SELECT * FROM security_master
QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY snapshot_date DESC, row_id DESC) = 1
