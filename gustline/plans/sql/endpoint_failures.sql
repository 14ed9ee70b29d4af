-- Requests, successes, failures and timeouts per service endpoint and UTC day.
WITH r AS (
  SELECT 'point' AS endpoint, fetched_at, status, body FROM point_responses
  UNION ALL SELECT 'stations', fetched_at, status, body FROM station_responses
  UNION ALL SELECT 'observation', fetched_at, status, body FROM observation_responses
  UNION ALL SELECT 'alerts', fetched_at, status, body FROM alert_responses
), f AS (
  SELECT endpoint, fetched_at::TIMESTAMP::DATE AS day, status IS NULL AS timeout,
         NOT coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT', false) AS failed
  FROM r
)
SELECT endpoint, day, count(*) AS requests, count(*) - count(*) FILTER (WHERE failed) AS ok,
       count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE timeout) AS timeouts
FROM f GROUP BY ALL
