-- Per enriched alert row, the failed table constraints joined by ',' (NULL when accepted).
WITH e AS ({{enriched_alerts}}),
c AS (
  SELECT "partition", "offset", alert_id, concat_ws(',',
    CASE WHEN alert_id IS NULL THEN 'alert_id_null' END,
    CASE WHEN length(alert_id) > 255 THEN 'alert_id_too_long' END,
    CASE WHEN length(event) > 100 THEN 'event_too_long' END,
    CASE WHEN length(city) > 50 THEN 'city_too_long' END,
    CASE WHEN length(severity) > 50 THEN 'severity_too_long' END,
    CASE WHEN length(urgency) > 50 THEN 'urgency_too_long' END,
    CASE WHEN length(certainty) > 50 THEN 'certainty_too_long' END,
    CASE WHEN length(response) > 50 THEN 'response_too_long' END) AS r
  FROM e
)
SELECT "partition", "offset", alert_id, nullif(r, '') AS reject_reason FROM c
