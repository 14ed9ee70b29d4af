-- The stored per-city daily averages table: daily means of cities that fit the table (non-NULL, at most 100 characters).
WITH obs AS ({{decoded_observations}})
SELECT time_bucket(INTERVAL 1 DAY, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 DAY, "timestamp") + INTERVAL 1 DAY AS window_end,
       city,
       avg(temperature_c) AS avg_temperature_c, avg(humidity_percent) AS avg_humidity,
       avg(wind_speed_kmh) AS avg_wind_speed_kmh, avg(pressure_hpa) AS avg_pressure_hpa
FROM obs WHERE city IS NOT NULL AND length(city) <= 100 GROUP BY ALL
