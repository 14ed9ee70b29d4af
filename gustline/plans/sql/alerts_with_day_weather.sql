-- Every stored alert with its city's average temperature and wind speed on the UTC day it takes effect.
-- Expects a view slug_names(city_key, city) giving each slug's display name.
WITH s AS ({{last_alert_writes}}),
obs AS ({{decoded_observations}}),
daily AS (
  SELECT "timestamp"::DATE AS day, city, avg(temperature_c) AS avg_temperature_c, avg(wind_speed_kmh) AS avg_wind_speed_kmh
  FROM obs GROUP BY ALL
)
SELECT s.alert_id, s.city, s.effective::DATE AS day, s.severity_level, d.avg_temperature_c, d.avg_wind_speed_kmh
FROM s LEFT JOIN slug_names n ON n.city_key = s.city
LEFT JOIN daily d ON d.day = s.effective::DATE AND d.city = n.city
WHERE s.effective IS NOT NULL
