-- Observation polls, successful polls and their share per location and UTC day of fetch.
SELECT city_key, fetched_at::TIMESTAMP::DATE AS day, count(*) AS polls,
  count(*) FILTER (WHERE coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT', false)) AS successful,
  count(*) FILTER (WHERE coalesce(status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT', false)) / count(*) AS success_share
FROM observation_responses GROUP BY ALL
