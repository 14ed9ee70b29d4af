-- Observation messages one poll publishes: successful fetches of resolved locations with city names and coordinates.
-- Expects a view slug_names(city_key, city) giving each slug's display name.
WITH f AS ({{flattened_observations}}), r AS ({{resolved_stations}})
SELECT f.city_key AS "key", f.station_id, f.observation_time, f.temperature_c, f.dewpoint_c, f.wind_speed_kmh,
  f.wind_direction_deg, f.wind_gust_kmh, f.humidity_percent, f.pressure_hpa, f.visibility_km, f.text_description, f.icon,
  f.present_weather,
  strftime(f.fetched_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(f.fetched_at) % 1000000 = 0 THEN '' ELSE '.' || lpad((microsecond(f.fetched_at) % 1000000)::VARCHAR, 6, '0') END || 'Z' AS fetched_at,
  n.city, r.lat AS latitude, r.lon AS longitude
FROM f JOIN r ON r.city_key = f.city_key JOIN slug_names n ON n.city_key = f.city_key
WHERE r.station_id IS NOT NULL AND r.station_id <> ''
