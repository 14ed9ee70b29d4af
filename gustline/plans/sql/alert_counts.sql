-- Alerts each location's poll returned (0 when the fetch failed or listed none).
SELECT city_key, fetched_at::TIMESTAMP AS fetched_at,
  CASE WHEN status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT' AND CASE WHEN json_valid(body) THEN json_type(body::JSON, '$.features') END = 'ARRAY'
       THEN json_array_length(CASE WHEN json_valid(body) THEN body END::JSON, '$.features') ELSE 0 END AS alert_count
FROM alert_responses
