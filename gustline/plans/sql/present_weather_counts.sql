-- Present-weather code occurrences per UTC day of arrival.
WITH obs AS ({{decoded_observations}}),
codes AS (SELECT "partition", "offset", "timestamp"::DATE AS day, unnest(present_weather) AS code FROM obs)
SELECT day, code, count(*) AS occurrences, count(DISTINCT ("partition", "offset")) AS records
FROM codes WHERE code IS NOT NULL GROUP BY ALL
