-- Alerts that left a city's feed at least two hours before expiry while the city was still polled.
WITH a AS ({{decoded_alerts}}),
t AS (
  SELECT *, date_trunc('millisecond', CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
    THEN try_cast(replace(fetched_at, 'Z', '') AS TIMESTAMP) END) AS event_time
  FROM a WHERE id IS NOT NULL AND city IS NOT NULL
), v AS (SELECT * FROM t WHERE event_time IS NOT NULL),
p AS (
  SELECT city, id, max(event_time) AS last_seen,
    arg_max({'x': expires}, {'t': event_time, 'p': "partition", 'o': "offset"}).x AS expires_text
  FROM v GROUP BY city, id
), c AS (SELECT city, id, last_seen, {{instant:expires_text}} AS expires FROM p)
SELECT c.city, c.id AS alert_id, c.last_seen, c.expires, min(v.event_time) AS next_seen
FROM c JOIN v ON v.city = c.city AND v.event_time >= c.last_seen + INTERVAL 1 HOUR AND v.event_time < c.expires
WHERE c.expires IS NOT NULL AND c.expires > c.last_seen + INTERVAL 2 HOUR
GROUP BY c.city, c.id, c.last_seen, c.expires
