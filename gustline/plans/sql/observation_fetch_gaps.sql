-- Gaps of more than 724 minutes between consecutive successful observation fetches of a location.
WITH ok AS (
  SELECT DISTINCT city_key, fetched_at::TIMESTAMP AS t FROM observation_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT'
), p AS (SELECT city_key, lag(t) OVER (PARTITION BY city_key ORDER BY t) AS gap_start, t AS gap_end FROM ok)
SELECT city_key, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 6e7 > 724
