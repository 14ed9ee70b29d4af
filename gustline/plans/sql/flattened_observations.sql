-- Successful latest-observation fetches flattened into renamed, typed measurements.
WITH ok AS (
  SELECT city_key, station_id, fetched_at::TIMESTAMP AS fetched_at, body::JSON AS b FROM observation_responses
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT'
)
SELECT city_key, station_id,
  CASE json_type(b, '$.properties.observationTime') WHEN 'VARCHAR' THEN json_extract_string(b, '$.properties.observationTime') WHEN 'NULL' THEN NULL ELSE json_extract(b, '$.properties.observationTime')::VARCHAR END AS observation_time,
  CASE WHEN json_type(b, '$.properties.temperature') = 'OBJECT' AND json_type(b, '$.properties.temperature.value') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(b, '$.properties.temperature.value')::DOUBLE END AS temperature_c,
  CASE WHEN json_type(b, '$.properties.dewpoint') = 'OBJECT' AND json_type(b, '$.properties.dewpoint.value') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(b, '$.properties.dewpoint.value')::DOUBLE END AS dewpoint_c,
  CASE WHEN json_type(b, '$.properties.windSpeed') = 'OBJECT' AND json_type(b, '$.properties.windSpeed.value') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(b, '$.properties.windSpeed.value')::DOUBLE END AS wind_speed_kmh,
  CASE WHEN json_type(b, '$.properties.windDirection') = 'OBJECT' AND json_type(b, '$.properties.windDirection.value') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(b, '$.properties.windDirection.value')::DOUBLE END AS wind_direction_deg,
  CASE WHEN json_type(b, '$.properties.windGust') = 'OBJECT' AND json_type(b, '$.properties.windGust.value') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(b, '$.properties.windGust.value')::DOUBLE END AS wind_gust_kmh,
  CASE WHEN json_type(b, '$.properties.relativeHumidity') = 'OBJECT' AND json_type(b, '$.properties.relativeHumidity.value') IN ('BIGINT','UBIGINT','DOUBLE') THEN json_extract(b, '$.properties.relativeHumidity.value')::DOUBLE END AS humidity_percent,
  CASE WHEN json_type(b, '$.properties.barometricPressure') = 'OBJECT' AND json_type(b, '$.properties.barometricPressure.value') IN ('BIGINT','UBIGINT','DOUBLE') THEN nullif(json_extract(b, '$.properties.barometricPressure.value')::DOUBLE, 0) / 100 END AS pressure_hpa,
  CASE WHEN json_type(b, '$.properties.visibility') = 'OBJECT' AND json_type(b, '$.properties.visibility.value') IN ('BIGINT','UBIGINT','DOUBLE') THEN nullif(json_extract(b, '$.properties.visibility.value')::DOUBLE, 0) / 1000 END AS visibility_km,
  json_extract_string(b, '$.properties.textDescription') AS text_description,
  json_extract_string(b, '$.properties.icon') AS icon,
  CASE WHEN json_type(b, '$.properties.presentWeather') = 'ARRAY'
       THEN list_transform(json_extract(b, '$.properties.presentWeather')::JSON[], lambda e: json_extract_string(e, '$.raw'))
       ELSE []::VARCHAR[] END AS present_weather,
  fetched_at
FROM ok
