-- Stations serving two or more monitored locations.
WITH r AS ({{resolved_stations}})
SELECT station_id, count(DISTINCT city_key) AS cities, list_sort(list(DISTINCT city_key)) AS city_keys
FROM r WHERE station_id IS NOT NULL AND station_id <> '' GROUP BY station_id HAVING count(DISTINCT city_key) >= 2
