-- Lowest and highest temperature, strongest gust and record count per city and UTC day of arrival.
WITH obs AS ({{decoded_observations}})
SELECT city, "timestamp"::DATE AS day, min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       max(wind_gust_kmh) AS max_wind_gust_kmh, count(*) AS records
FROM obs GROUP BY ALL
