-- Alerts with a kept version followed later by a version below Moderate.
WITH a AS ({{decoded_alerts}}),
t AS (
  SELECT *, date_trunc('millisecond', CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
    THEN try_cast(replace(fetched_at, 'Z', '') AS TIMESTAMP) END) AS event_time,
    coalesce(severity IN ('Moderate', 'Severe', 'Extreme'), false) AS kept
  FROM a WHERE id IS NOT NULL
), o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_time ASC NULLS FIRST, "partition", "offset") AS rn FROM t),
fk AS (SELECT id, min(rn) AS first_kept FROM o WHERE kept GROUP BY id),
dn AS (SELECT o.id, min(o.rn) AS down_rn FROM o JOIN fk USING (id) WHERE NOT o.kept AND o.rn > fk.first_kept GROUP BY o.id),
kb AS (SELECT o.id, max(o.rn) AS kept_rn FROM o JOIN dn USING (id) WHERE o.kept AND o.rn < dn.down_rn GROUP BY o.id)
SELECT kb.id AS alert_id, k.severity AS kept_severity, k.event_time AS kept_at, d.event_time AS downgraded_at, d.severity AS new_severity
FROM kb JOIN dn USING (id) JOIN o k ON k.id = kb.id AND k.rn = kb.kept_rn JOIN o d ON d.id = dn.id AND d.rn = dn.down_rn
