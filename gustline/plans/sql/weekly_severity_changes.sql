-- Distinct alerts per city, week and severity level, and how many more than in the week before.
WITH a AS ({{decoded_alerts}}),
t AS (
  SELECT *, CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
                 THEN try_cast(replace(fetched_at, 'Z', '') AS TIMESTAMP) END AS event_time
  FROM a
),
n AS (
  SELECT city, date_trunc('week', event_time)::DATE AS week_start,
         CASE severity WHEN 'Extreme' THEN 4 WHEN 'Severe' THEN 3 WHEN 'Moderate' THEN 2 WHEN 'Minor' THEN 1 ELSE 0 END AS severity_level,
         count(DISTINCT id) AS alerts
  FROM t WHERE id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
k AS (
  SELECT city, week_start, severity_level FROM n
  UNION SELECT city, (week_start + INTERVAL 7 DAY)::DATE, severity_level FROM n WHERE week_start < (SELECT max(week_start) FROM n)
)
SELECT k.city, k.week_start, k.severity_level, coalesce(now.alerts, 0) AS alerts, coalesce(now.alerts, 0) - coalesce(old.alerts, 0) AS change
FROM k
LEFT JOIN n AS now ON now.city IS NOT DISTINCT FROM k.city AND now.week_start = k.week_start AND now.severity_level = k.severity_level
LEFT JOIN n AS old ON old.city IS NOT DISTINCT FROM k.city AND old.week_start = k.week_start - INTERVAL 7 DAY AND old.severity_level = k.severity_level
