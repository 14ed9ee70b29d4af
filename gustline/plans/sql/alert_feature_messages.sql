-- One alert message per listed feature with properties, from successful active-alert fetches.
WITH ok AS (
  SELECT city_key, fetched_at::TIMESTAMP AS fetched_at, body::JSON AS b FROM alert_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT'
    AND json_type(body::JSON, '$.features') = 'ARRAY'
), f AS (SELECT city_key, fetched_at, unnest(json_extract(b, '$.features')::JSON[]) AS feat FROM ok)
SELECT city_key AS city,
  strftime(fetched_at, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond(fetched_at) % 1000000 = 0 THEN '' ELSE '.' || lpad((microsecond(fetched_at) % 1000000)::VARCHAR, 6, '0') END AS fetched_at,
  json_extract_string(feat, '$.id') AS id,
  json_extract_string(feat, '$.properties.event') AS event,
  json_extract_string(feat, '$.properties.headline') AS headline,
  json_extract_string(feat, '$.properties.severity') AS severity,
  json_extract_string(feat, '$.properties.urgency') AS urgency,
  json_extract_string(feat, '$.properties.certainty') AS certainty,
  json_extract_string(feat, '$.properties.sent') AS sent,
  json_extract_string(feat, '$.properties.effective') AS effective,
  json_extract_string(feat, '$.properties.expires') AS expires,
  json_extract_string(feat, '$.properties.areaDesc') AS "areaDesc",
  json_extract_string(feat, '$.properties.description') AS description,
  json_extract_string(feat, '$.properties.instruction') AS instruction,
  json_extract_string(feat, '$.properties.response') AS response
FROM f WHERE json_type(feat, '$.properties') = 'OBJECT'
