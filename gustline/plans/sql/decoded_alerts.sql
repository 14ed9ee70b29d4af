-- Alert messages decoded leniently: the 15 declared text fields of every JSON-object value.
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS v FROM alert_messages
), o AS (
  SELECT * FROM r WHERE CASE WHEN json_valid(v) THEN json_type(v::JSON) END = 'OBJECT'
)
SELECT "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp", "key",
  CASE json_type(v::JSON, '$.city') WHEN 'VARCHAR' THEN json_extract_string(v, '$.city') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.city')::VARCHAR END AS "city",
  CASE json_type(v::JSON, '$.fetched_at') WHEN 'VARCHAR' THEN json_extract_string(v, '$.fetched_at') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.fetched_at')::VARCHAR END AS "fetched_at",
  CASE json_type(v::JSON, '$.id') WHEN 'VARCHAR' THEN json_extract_string(v, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.id')::VARCHAR END AS "id",
  CASE json_type(v::JSON, '$.event') WHEN 'VARCHAR' THEN json_extract_string(v, '$.event') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.event')::VARCHAR END AS "event",
  CASE json_type(v::JSON, '$.headline') WHEN 'VARCHAR' THEN json_extract_string(v, '$.headline') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.headline')::VARCHAR END AS "headline",
  CASE json_type(v::JSON, '$.severity') WHEN 'VARCHAR' THEN json_extract_string(v, '$.severity') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.severity')::VARCHAR END AS "severity",
  CASE json_type(v::JSON, '$.urgency') WHEN 'VARCHAR' THEN json_extract_string(v, '$.urgency') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.urgency')::VARCHAR END AS "urgency",
  CASE json_type(v::JSON, '$.certainty') WHEN 'VARCHAR' THEN json_extract_string(v, '$.certainty') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.certainty')::VARCHAR END AS "certainty",
  CASE json_type(v::JSON, '$.sent') WHEN 'VARCHAR' THEN json_extract_string(v, '$.sent') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.sent')::VARCHAR END AS "sent",
  CASE json_type(v::JSON, '$.effective') WHEN 'VARCHAR' THEN json_extract_string(v, '$.effective') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.effective')::VARCHAR END AS "effective",
  CASE json_type(v::JSON, '$.expires') WHEN 'VARCHAR' THEN json_extract_string(v, '$.expires') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.expires')::VARCHAR END AS "expires",
  CASE json_type(v::JSON, '$.areaDesc') WHEN 'VARCHAR' THEN json_extract_string(v, '$.areaDesc') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.areaDesc')::VARCHAR END AS "areaDesc",
  CASE json_type(v::JSON, '$.description') WHEN 'VARCHAR' THEN json_extract_string(v, '$.description') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.description')::VARCHAR END AS "description",
  CASE json_type(v::JSON, '$.instruction') WHEN 'VARCHAR' THEN json_extract_string(v, '$.instruction') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.instruction')::VARCHAR END AS "instruction",
  CASE json_type(v::JSON, '$.response') WHEN 'VARCHAR' THEN json_extract_string(v, '$.response') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.response')::VARCHAR END AS "response"
FROM o
