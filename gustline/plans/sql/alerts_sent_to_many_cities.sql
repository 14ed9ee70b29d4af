-- Alerts sent for two or more cities, with the city the keyed table keeps.
WITH a AS ({{decoded_alerts}}),
m AS (
  SELECT id, count(DISTINCT city) AS cities, list_sort(list(DISTINCT city)) AS city_list
  FROM a WHERE id IS NOT NULL AND city IS NOT NULL GROUP BY id HAVING count(DISTINCT city) >= 2
), s AS ({{last_alert_writes}})
SELECT m.id AS alert_id, m.cities, m.city_list, s.city AS stored_city FROM m LEFT JOIN s ON s.alert_id = m.id
