-- Enriched alerts the stored table accepts (non-NULL id, text within the column widths).
SELECT * FROM ({{enriched_alerts}})
WHERE alert_id IS NOT NULL AND length(alert_id) <= 255 AND coalesce(length(event), 0) <= 100
  AND coalesce(length(city), 0) <= 50 AND coalesce(length(severity), 0) <= 50 AND coalesce(length(urgency), 0) <= 50
  AND coalesce(length(certainty), 0) <= 50 AND coalesce(length(response), 0) <= 50
