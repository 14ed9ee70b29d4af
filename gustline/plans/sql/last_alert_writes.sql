-- The last accepted write of each alert id by (event_time with NULL first, partition, offset).
WITH w AS ({{accepted_alerts}}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY event_time DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rn FROM w
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
