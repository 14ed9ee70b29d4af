-- Maximal runs of consecutive hourly polls per city and alert.
WITH a AS ({{decoded_alerts}}),
t AS (
  SELECT city, id, date_trunc('hour', date_trunc('millisecond', CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
    THEN try_cast(replace(fetched_at, 'Z', '') AS TIMESTAMP) END)) AS h
  FROM a WHERE id IS NOT NULL AND city IS NOT NULL
), d AS (SELECT DISTINCT city, id, h FROM t WHERE h IS NOT NULL),
g AS (SELECT *, epoch(h) // 3600 - row_number() OVER (PARTITION BY city, id ORDER BY h) AS grp FROM d)
SELECT city, id AS alert_id, min(h) AS episode_start, max(h) AS episode_end, count(*) AS polls FROM g GROUP BY city, id, grp
