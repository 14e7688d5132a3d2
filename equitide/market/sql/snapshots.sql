-- The last master row of each security and snapshot.
SELECT * FROM security_master
QUALIFY row_number() OVER (PARTITION BY security_id, snapshot_date ORDER BY row_id DESC) = 1
