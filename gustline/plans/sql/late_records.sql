-- Records more than 10 s behind the latest earlier record (by offset) of their partition.
WITH r AS (SELECT DISTINCT "partition", "offset", decode("key") AS "key", "timestamp"::TIMESTAMP AS ts FROM weather_data),
m AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier FROM r
)
SELECT "partition", "offset", "key", ts AS "timestamp", max_earlier,
       (epoch_us(max_earlier) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM m WHERE (epoch_us(max_earlier) - epoch_us(ts)) / 1e6 > 10
