-- Native-style changes between the two stored-table states (split style is this with each 'u' as 'd' then 'c').
WITH s1 AS (SELECT DISTINCT * EXCLUDE (snapshot_id, taken_at) FROM alert_snapshots WHERE snapshot_id = 1),
s2 AS (SELECT DISTINCT * EXCLUDE (snapshot_id, taken_at) FROM alert_snapshots WHERE snapshot_id = 2),
j AS (SELECT s1.alert_id AS b_id, s2.alert_id AS a_id, s1 AS b, s2 AS a FROM s1 FULL OUTER JOIN s2 ON s1.alert_id = s2.alert_id)
SELECT CASE WHEN b_id IS NULL THEN 'c' WHEN a_id IS NULL THEN 'd' ELSE 'u' END AS op, coalesce(a_id, b_id) AS alert_id
FROM j WHERE b_id IS NULL OR a_id IS NULL OR b IS DISTINCT FROM a
