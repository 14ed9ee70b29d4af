-- Each location linked to the first station of its grid point; failed station lookups keep a NULL station.
WITH p AS (
  SELECT l.city_key, l.lat, l.lon, json_extract_string(pr.body, '$.properties.observationStations') AS stations_url
  FROM locations l JOIN point_responses pr ON pr.city_key = l.city_key
  WHERE pr.status = 200 AND CASE WHEN json_valid(pr.body) THEN json_type(pr.body::JSON) END = 'OBJECT'
    AND json_type(pr.body::JSON, '$.properties') = 'OBJECT'
), s AS (
  SELECT stations_url,
    coalesce(nullif(json_extract_string(body, '$.features[0].properties.stationIdentifier'), ''),
             nullif(regexp_extract(regexp_replace(json_extract_string(body, '$.features[0].id'), '/+$', ''), '[^/]*$'), '')) AS station_id
  FROM station_responses WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'OBJECT'
)
SELECT p.city_key, s.station_id, p.lat, p.lon FROM p LEFT JOIN s ON s.stations_url = p.stations_url
