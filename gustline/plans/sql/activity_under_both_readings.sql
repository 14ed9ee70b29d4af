-- Active flag and duration of each kept alert message with UTC offsets honoured and discarded.
WITH a AS ({{decoded_alerts}}),
t AS (
  SELECT *, date_trunc('millisecond', CASE WHEN regexp_full_match(fetched_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?')
    THEN try_cast(replace(fetched_at, 'Z', '') AS TIMESTAMP) END) AS event_time
  FROM a
),
clock AS (SELECT max(event_time) AS as_of FROM t),
k AS (
  SELECT t.*, {{instant:effective}} AS eff_i, {{instant:expires}} AS exp_i, {{wall:effective}} AS eff_w, {{wall:expires}} AS exp_w
  FROM t WHERE severity IN ('Moderate', 'Severe', 'Extreme')
)
SELECT "partition", "offset", id AS alert_id,
  (expires IS NULL OR exp_i > (SELECT as_of FROM clock)) AND (effective IS NULL OR eff_i <= (SELECT as_of FROM clock)) AS active_instant,
  (expires IS NULL OR exp_w > (SELECT as_of FROM clock)) AND (effective IS NULL OR eff_w <= (SELECT as_of FROM clock)) AS active_wall_clock,
  sign(epoch(exp_i) - epoch(eff_i)) * floor((abs(epoch(exp_i) - epoch(eff_i))::BIGINT * 1000000 + 1800) / 3600) / 1e6 AS hours_instant,
  sign(epoch(exp_w) - epoch(eff_w)) * floor((abs(epoch(exp_w) - epoch(eff_w))::BIGINT * 1000000 + 1800) / 3600) / 1e6 AS hours_wall_clock
FROM k
