-- Records of both topics by UTC day and partition, each (partition, offset) once.
WITH t AS (
  SELECT DISTINCT 'weather_data' AS topic, "partition", "offset", "key", "value", "timestamp" FROM weather_data
  UNION ALL
  SELECT DISTINCT 'alert_messages', "partition", "offset", "key", "value", "timestamp" FROM alert_messages
)
SELECT topic, "timestamp"::DATE AS day, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
  count(DISTINCT "key") AS keys, sum(octet_length("value"))::BIGINT AS value_bytes
FROM t GROUP BY ALL
