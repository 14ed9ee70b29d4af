-- Daily per-city average rows the averages table refuses, with the reason.
WITH obs AS ({{decoded_observations}})
SELECT DISTINCT time_bucket(INTERVAL 1 DAY, "timestamp") AS window_start, city,
       CASE WHEN city IS NULL THEN 'city_null' ELSE 'city_too_long' END AS reject_reason
FROM obs WHERE city IS NULL OR length(city) > 100
