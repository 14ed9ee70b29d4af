-- Per-city means over one-hour windows of arrival time.
WITH obs AS ({{decoded_observations}})
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end,
       city,
       avg(temperature_c) AS avg_temperature_c, avg(humidity_percent) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh, avg(pressure_hpa) AS avg_pressure_hpa
FROM obs GROUP BY ALL
