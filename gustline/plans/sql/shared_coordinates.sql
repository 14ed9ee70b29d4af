-- Coordinates held by two or more locations.
SELECT lat, lon, count(DISTINCT city_key) AS n, list_sort(list(DISTINCT city_key)) AS city_keys
FROM locations GROUP BY lat, lon HAVING count(DISTINCT city_key) >= 2
