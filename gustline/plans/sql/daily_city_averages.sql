-- Per-city means over one-day windows of arrival time.
WITH obs AS ({{decoded_observations}})
SELECT time_bucket(INTERVAL 1 DAY, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 DAY, "timestamp") + INTERVAL 1 DAY AS window_end,
       city,
       avg(temperature_c) AS avg_temperature_c, avg(humidity_percent) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh, avg(pressure_hpa) AS avg_pressure_hpa
FROM obs GROUP BY ALL
