-- Alert messages and distinct alerts per UTC day of the fetch stamp and raw severity.
WITH a AS ({{decoded_alerts}}),
t AS (
  SELECT *, CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
                 THEN try_cast(replace(fetched_at, 'Z', '') AS TIMESTAMP) END AS event_time
  FROM a
)
SELECT event_time::DATE AS day, severity, count(*) AS messages, count(DISTINCT id) AS alerts FROM t GROUP BY ALL
