-- Ten rows of the later stored table with the smallest alert ids (byte order).
SELECT * EXCLUDE (snapshot_id, taken_at) FROM (SELECT DISTINCT * FROM alert_snapshots WHERE snapshot_id = 2)
ORDER BY alert_id::BLOB LIMIT 10
