-- Observation messages decoded leniently: one row per (partition, offset) whose value is a JSON object.
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode("key") AS "key", decode("value") AS v FROM weather_data
), o AS (
  SELECT * FROM r WHERE CASE WHEN json_valid(v) THEN json_type(v::JSON) END = 'OBJECT'
)
SELECT "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp", "key",
  CASE json_type(v::JSON, '$.station_id') WHEN 'VARCHAR' THEN json_extract_string(v, '$.station_id') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.station_id')::VARCHAR END AS station_id,
  CASE json_type(v::JSON, '$.observation_time') WHEN 'VARCHAR' THEN json_extract_string(v, '$.observation_time') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.observation_time')::VARCHAR END AS observation_time,
  CASE WHEN json_type(v::JSON, '$.temperature_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.temperature_c')::DOUBLE
       WHEN json_type(v::JSON, '$.temperature_c') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.temperature_c'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.temperature_c')::DOUBLE END AS temperature_c,
  CASE WHEN json_type(v::JSON, '$.dewpoint_c') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.dewpoint_c')::DOUBLE
       WHEN json_type(v::JSON, '$.dewpoint_c') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.dewpoint_c'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.dewpoint_c')::DOUBLE END AS dewpoint_c,
  CASE WHEN json_type(v::JSON, '$.wind_speed_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.wind_speed_kmh')::DOUBLE
       WHEN json_type(v::JSON, '$.wind_speed_kmh') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.wind_speed_kmh'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.wind_speed_kmh')::DOUBLE END AS wind_speed_kmh,
  CASE WHEN json_type(v::JSON, '$.wind_direction_deg') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.wind_direction_deg')::DOUBLE
       WHEN json_type(v::JSON, '$.wind_direction_deg') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.wind_direction_deg'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.wind_direction_deg')::DOUBLE END AS wind_direction_deg,
  CASE WHEN json_type(v::JSON, '$.wind_gust_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.wind_gust_kmh')::DOUBLE
       WHEN json_type(v::JSON, '$.wind_gust_kmh') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.wind_gust_kmh'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.wind_gust_kmh')::DOUBLE END AS wind_gust_kmh,
  CASE WHEN json_type(v::JSON, '$.humidity_percent') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.humidity_percent')::DOUBLE
       WHEN json_type(v::JSON, '$.humidity_percent') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.humidity_percent'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.humidity_percent')::DOUBLE END AS humidity_percent,
  CASE WHEN json_type(v::JSON, '$.pressure_hpa') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.pressure_hpa')::DOUBLE
       WHEN json_type(v::JSON, '$.pressure_hpa') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.pressure_hpa'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.pressure_hpa')::DOUBLE END AS pressure_hpa,
  CASE WHEN json_type(v::JSON, '$.visibility_km') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.visibility_km')::DOUBLE
       WHEN json_type(v::JSON, '$.visibility_km') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.visibility_km'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.visibility_km')::DOUBLE END AS visibility_km,
  CASE json_type(v::JSON, '$.text_description') WHEN 'VARCHAR' THEN json_extract_string(v, '$.text_description') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.text_description')::VARCHAR END AS text_description,
  CASE json_type(v::JSON, '$.icon') WHEN 'VARCHAR' THEN json_extract_string(v, '$.icon') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.icon')::VARCHAR END AS icon,
  CASE WHEN json_type(v::JSON, '$.present_weather') = 'ARRAY'
       THEN list_transform(json_extract(v, '$.present_weather')::JSON[], lambda e: CASE json_type(e) WHEN 'VARCHAR' THEN e->>'$' WHEN 'NULL' THEN NULL ELSE e::VARCHAR END) END AS present_weather,
  CASE json_type(v::JSON, '$.fetched_at') WHEN 'VARCHAR' THEN json_extract_string(v, '$.fetched_at') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.fetched_at')::VARCHAR END AS fetched_at,
  CASE WHEN json_type(v::JSON, '$.location') = 'OBJECT' THEN
    CASE json_type(v::JSON, '$.location.city') WHEN 'VARCHAR' THEN json_extract_string(v, '$.location.city') WHEN 'NULL' THEN NULL ELSE json_extract(v, '$.location.city')::VARCHAR END END AS city,
  CASE WHEN json_type(v::JSON, '$.location') = 'OBJECT' THEN
    CASE WHEN json_type(v::JSON, '$.location.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.location.latitude')::DOUBLE
         WHEN json_type(v::JSON, '$.location.latitude') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.location.latitude'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.location.latitude')::DOUBLE END END AS latitude,
  CASE WHEN json_type(v::JSON, '$.location') = 'OBJECT' THEN
    CASE WHEN json_type(v::JSON, '$.location.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '$.location.longitude')::DOUBLE
         WHEN json_type(v::JSON, '$.location.longitude') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.location.longitude'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN json_extract_string(v, '$.location.longitude')::DOUBLE END END AS longitude
FROM o
