-- Stored alerts whose active flag disagrees with their validity when the later state was taken.
WITH s AS (SELECT DISTINCT * FROM alert_snapshots WHERE snapshot_id = 2),
c AS (SELECT max(taken_at) AS as_of FROM s),
j AS (
  SELECT alert_id, city, is_active AS stored_is_active,
    (expires IS NULL OR expires > (SELECT as_of FROM c)) AND (effective IS NULL OR effective <= (SELECT as_of FROM c)) AS current_is_active,
    expires::TIMESTAMP AS expires
  FROM s
)
SELECT * FROM j WHERE stored_is_active IS DISTINCT FROM current_is_active
