-- City slugs named by messages but absent from the location table.
WITH a AS ({{decoded_alerts}}),
names AS (
  SELECT 'weather_data' AS source, decode("key") AS name FROM (SELECT DISTINCT "partition", "offset", "key" FROM weather_data)
  UNION ALL SELECT 'alert_messages', city FROM a
)
SELECT source, name, count(*) AS records FROM names
WHERE name IS NOT NULL AND name NOT IN (SELECT city_key FROM locations) GROUP BY ALL
