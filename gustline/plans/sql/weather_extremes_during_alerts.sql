-- Latest version of each city's alert with the extremes of the readings taken while it was in force.
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY city, alert_id ORDER BY event_time DESC NULLS LAST, "partition" DESC, "offset" DESC) AS nth
  FROM ({{enriched_alerts}}) WHERE city IS NOT NULL AND alert_id IS NOT NULL
),
s AS (SELECT * FROM e WHERE nth = 1 AND effective IS NOT NULL AND expires IS NOT NULL),
r AS (SELECT *, {{instant:observation_time}} AS observed_at FROM ({{decoded_observations}}))
SELECT s.city, s.alert_id, any_value(s.event) AS event, any_value(s.severity_level) AS severity_level, any_value(s.effective) AS effective,
  any_value(s.expires) AS expires, count(DISTINCT observed_at) AS readings, min(temperature_c) AS min_temperature_c,
  max(temperature_c) AS max_temperature_c, max(wind_speed_kmh) AS max_wind_speed_kmh, max(wind_gust_kmh) AS max_wind_gust_kmh,
  min(visibility_km) AS min_visibility_km
FROM s LEFT JOIN r ON r."key" = s.city AND observed_at >= s.effective AND observed_at < s.expires
GROUP BY s.city, s.alert_id
