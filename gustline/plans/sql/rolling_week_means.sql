-- Per city and UTC day with records: means over the seven days ending that day, over all their records.
WITH obs AS ({{decoded_observations}}),
d AS (
  SELECT city, "timestamp"::DATE AS day,
    sum(temperature_c) AS st, count(temperature_c) AS nt, sum(humidity_percent) AS sh, count(humidity_percent) AS nh,
    sum(wind_speed_kmh) AS sw, count(wind_speed_kmh) AS nw, sum(pressure_hpa) AS sp, count(pressure_hpa) AS np
  FROM obs WHERE city IS NOT NULL GROUP BY ALL
), r AS (
  SELECT city, day,
    sum(st) OVER w AS st, sum(nt) OVER w AS nt, sum(sh) OVER w AS sh, sum(nh) OVER w AS nh,
    sum(sw) OVER w AS sw, sum(nw) OVER w AS nw, sum(sp) OVER w AS sp, sum(np) OVER w AS np
  FROM d WINDOW w AS (PARTITION BY city ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT city, day, st / nullif(nt, 0) AS week_avg_temperature_c, sh / nullif(nh, 0) AS week_avg_humidity,
  sw / nullif(nw, 0) AS week_avg_wind_speed_kmh, sp / nullif(np, 0) AS week_avg_pressure_hpa
FROM r
