-- Row changes of the keyed table as accepted writes apply in order: 'c' first write, 'u' when any written column changes.
WITH w AS ({{accepted_alerts}}),
img AS (
  SELECT alert_id, "partition", "offset", event_time,
    {'city': city, 'alert_id': alert_id, 'event': event, 'headline': headline, 'severity': severity, 'severity_level': severity_level,
     'urgency': urgency, 'certainty': certainty, 'sent': sent, 'effective': effective, 'expires': expires, 'is_active': is_active,
     'alert_duration_hours': alert_duration_hours, 'area_desc': area_desc, 'description': description, 'instruction': instruction,
     'response': response} AS after
  FROM w
),
p AS (SELECT *, lag(after) OVER (PARTITION BY alert_id ORDER BY event_time ASC NULLS FIRST, "partition", "offset") AS before FROM img)
SELECT alert_id, "partition", "offset", event_time, CASE WHEN before IS NULL THEN 'c' ELSE 'u' END AS op
FROM p WHERE before IS NULL OR before IS DISTINCT FROM after
