-- Messages whose reading is more than 3 hours older than the fetch that delivered it.
WITH obs AS ({{decoded_observations}}),
t AS (
  SELECT "partition", "offset", city, station_id, {{instant:observation_time}} AS observation_at,
    CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?') THEN try_cast(replace(fetched_at, 'Z', '') AS TIMESTAMP) END AS fetched_at_ts
  FROM obs
)
SELECT *, (epoch_us(fetched_at_ts) - epoch_us(observation_at)) / 3.6e9 AS age_hours FROM t
WHERE observation_at IS NOT NULL AND fetched_at_ts IS NOT NULL AND (epoch_us(fetched_at_ts) - epoch_us(observation_at)) / 3.6e9 > 3
