-- Topic records whose value is not a JSON object, with the reason, for both topics.
WITH r AS (
  SELECT DISTINCT 'weather_data' AS topic, "partition", "offset", decode("key") AS "key", decode("value") AS v FROM weather_data
  UNION ALL
  SELECT DISTINCT 'alert_messages' AS topic, "partition", "offset", decode("key") AS "key", decode("value") AS v FROM alert_messages
)
SELECT topic, "partition", "offset", "key",
  CASE WHEN regexp_full_match(v, '\s*') THEN 'empty' WHEN NOT json_valid(v) THEN 'not_json' ELSE 'not_object' END AS reason
FROM r
WHERE coalesce(CASE WHEN json_valid(v) THEN json_type(v::JSON) END, '') <> 'OBJECT'
