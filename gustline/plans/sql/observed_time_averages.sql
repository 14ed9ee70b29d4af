-- Per-city means over one-day windows of the observation time read as an instant.
WITH obs AS ({{decoded_observations}}),
t AS (SELECT *, {{instant:observation_time}} AS observed_at FROM obs)
SELECT time_bucket(INTERVAL 1 DAY, observed_at) AS window_start, time_bucket(INTERVAL 1 DAY, observed_at) + INTERVAL 1 DAY AS window_end, city,
  avg(temperature_c) AS avg_temperature_c, avg(humidity_percent) AS avg_humidity, avg(wind_speed_kmh) AS avg_wind_speed_kmh, avg(pressure_hpa) AS avg_pressure_hpa
FROM t WHERE observed_at IS NOT NULL GROUP BY ALL
