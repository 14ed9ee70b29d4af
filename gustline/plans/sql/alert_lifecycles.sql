-- Each alert's first and last sighting, polls, cities, versions and first and last severity.
WITH a AS ({{decoded_alerts}}),
t AS (
  SELECT *, date_trunc('millisecond', CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
    THEN try_cast(replace(fetched_at, 'Z', '') AS TIMESTAMP) END) AS event_time
  FROM a WHERE id IS NOT NULL
), v AS (
  SELECT *, {'event': event, 'headline': headline, 'severity': severity, 'urgency': urgency, 'certainty': certainty, 'sent': sent,
             'effective': effective, 'expires': expires, 'areaDesc': "areaDesc", 'description': description,
             'instruction': instruction, 'response': response} AS f,
    row_number() OVER (PARTITION BY id ORDER BY event_time ASC NULLS FIRST, "partition", "offset") AS rn
  FROM t
), p AS (SELECT *, lag(f) OVER (PARTITION BY id ORDER BY rn) AS pf FROM v)
SELECT id AS alert_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(DISTINCT event_time) AS polls,
  count(DISTINCT city) AS cities, 1 + count(*) FILTER (WHERE pf IS NOT NULL AND pf IS DISTINCT FROM f) AS versions,
  arg_min({'s': severity}, rn).s AS first_severity, arg_max({'s': severity}, rn).s AS last_severity
FROM p GROUP BY id
