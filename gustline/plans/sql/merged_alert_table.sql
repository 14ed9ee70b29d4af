-- The later stored table with the latest accepted writes merged in; new keys get insert time 2030-01-01.
WITH t AS (SELECT DISTINCT * EXCLUDE (snapshot_id, taken_at) FROM alert_snapshots WHERE snapshot_id = 2),
b AS ({{last_alert_writes}})
SELECT
  CASE WHEN b.alert_id IS NOT NULL THEN b.city ELSE t.city END AS city,
  coalesce(b.alert_id, t.alert_id) AS alert_id,
  CASE WHEN b.alert_id IS NOT NULL THEN b.event ELSE t.event END AS event,
  CASE WHEN b.alert_id IS NOT NULL THEN b.headline ELSE t.headline END AS headline,
  CASE WHEN b.alert_id IS NOT NULL THEN b.severity ELSE t.severity END AS severity,
  CASE WHEN b.alert_id IS NOT NULL THEN b.severity_level ELSE t.severity_level END AS severity_level,
  CASE WHEN b.alert_id IS NOT NULL THEN b.urgency ELSE t.urgency END AS urgency,
  CASE WHEN b.alert_id IS NOT NULL THEN b.certainty ELSE t.certainty END AS certainty,
  CASE WHEN b.alert_id IS NOT NULL THEN b.sent ELSE t.sent::TIMESTAMP END AS sent,
  CASE WHEN b.alert_id IS NOT NULL THEN b.effective ELSE t.effective::TIMESTAMP END AS effective,
  CASE WHEN b.alert_id IS NOT NULL THEN b.expires ELSE t.expires::TIMESTAMP END AS expires,
  CASE WHEN b.alert_id IS NOT NULL THEN b.is_active ELSE t.is_active END AS is_active,
  CASE WHEN b.alert_id IS NOT NULL THEN b.alert_duration_hours ELSE t.alert_duration_hours END AS alert_duration_hours,
  CASE WHEN b.alert_id IS NOT NULL THEN b.area_desc ELSE t.area_desc END AS area_desc,
  CASE WHEN b.alert_id IS NOT NULL THEN b.description ELSE t.description END AS description,
  CASE WHEN b.alert_id IS NOT NULL THEN b.instruction ELSE t.instruction END AS instruction,
  CASE WHEN b.alert_id IS NOT NULL THEN b.response ELSE t.response END AS response,
  CASE WHEN t.alert_id IS NOT NULL THEN t.insert_time::TIMESTAMP ELSE TIMESTAMP '2030-01-01 00:00:00' END AS insert_time
FROM t FULL OUTER JOIN b ON t.alert_id = b.alert_id
