-- Moderate-or-worse alerts in force per city and UTC hour start (effective <= hour < expires).
WITH e AS ({{enriched_alerts}}),
l AS (
  SELECT city, alert_id, arg_max({'eff': effective, 'exp': expires, 'lvl': severity_level},
                                 {'n': event_time IS NOT NULL, 't': event_time, 'p': "partition", 'o': "offset"}) AS r
  FROM e WHERE alert_id IS NOT NULL GROUP BY city, alert_id
), s AS (SELECT city, alert_id, r.eff AS eff, r.exp AS ex, r.lvl AS lvl FROM l WHERE r.eff IS NOT NULL AND r.exp IS NOT NULL),
h AS (
  SELECT city, alert_id, lvl, unnest(generate_series(date_trunc('hour', eff + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND),
                                                    date_trunc('hour', ex - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
  FROM s WHERE date_trunc('hour', eff + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) <= date_trunc('hour', ex - INTERVAL 1 MICROSECOND)
)
SELECT city, hour, count(DISTINCT alert_id) AS active_alerts, max(lvl) AS max_severity_level FROM h GROUP BY city, hour
