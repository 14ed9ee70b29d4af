-- Every location's latest reading, mean temperature of the last day, and alerts in force when the last record arrived.
WITH c AS (SELECT greatest((SELECT max("timestamp") FROM weather_data), (SELECT max("timestamp") FROM alert_messages))::TIMESTAMP AS as_of),
o AS (SELECT * FROM ({{decoded_observations}})),
n AS (SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS nth FROM o),
d AS (SELECT "key", avg(temperature_c) AS mean FROM o WHERE "timestamp"::DATE = (SELECT as_of::DATE FROM c) GROUP BY 1),
e AS (
  SELECT *, row_number() OVER (PARTITION BY city, alert_id ORDER BY event_time DESC NULLS LAST, "partition" DESC, "offset" DESC) AS nth
  FROM ({{enriched_alerts}}) WHERE alert_id IS NOT NULL
),
raw AS (SELECT "partition", "offset", effective AS effective_text, expires AS expires_text FROM ({{decoded_alerts}})),
f AS (
  SELECT city, count(*) AS active_alerts, max(severity_level) AS max_severity_level
  FROM e JOIN raw USING ("partition", "offset"), c
  WHERE nth = 1 AND (expires_text IS NULL OR expires > as_of) AND (effective_text IS NULL OR effective <= as_of)
  GROUP BY city
)
SELECT l.city_key, n."timestamp" AS reading_at, n.temperature_c, n.wind_speed_kmh, n.text_description, d.mean AS avg_temperature_today,
  coalesce(f.active_alerts, 0) AS active_alerts, f.max_severity_level
FROM locations l LEFT JOIN n ON n."key" = l.city_key AND n.nth = 1 LEFT JOIN d ON d."key" = l.city_key LEFT JOIN f ON f.city = l.city_key
