-- Kept (Moderate or worse) alert messages, enriched; activity judged at the feed's last poll, UTC offsets honoured.
WITH a AS ({{decoded_alerts}}),
t AS (
  SELECT *, date_trunc('millisecond',
    CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
         THEN try_cast(replace(fetched_at, 'Z', '') AS TIMESTAMP) END) AS event_time
  FROM a
),
clock AS (SELECT max(event_time) AS as_of FROM t),
k AS (
  SELECT t.*, {{instant:sent}} AS sent_at, {{instant:effective}} AS effective_at, {{instant:expires}} AS expires_at
  FROM t WHERE severity IN ('Moderate', 'Severe', 'Extreme')
)
SELECT "partition", "offset", event_time, city, id AS alert_id, event, headline, severity,
  CASE severity WHEN 'Extreme' THEN 4 WHEN 'Severe' THEN 3 WHEN 'Moderate' THEN 2 END AS severity_level,
  urgency, certainty, sent_at AS sent, effective_at AS effective, expires_at AS expires,
  (expires IS NULL OR expires_at > (SELECT as_of FROM clock)) AND (effective IS NULL OR effective_at <= (SELECT as_of FROM clock)) AS is_active,
  sign(epoch(expires_at) - epoch(effective_at))
    * floor((abs(epoch(expires_at) - epoch(effective_at))::BIGINT * 1000000 + 1800) / 3600) / 1e6 AS alert_duration_hours,
  "areaDesc" AS area_desc, description, instruction, response
FROM k
