-- Observation messages whose station differs from the one resolved for their city.
WITH obs AS ({{decoded_observations}}), r AS ({{resolved_stations}})
SELECT obs."partition", obs."offset", obs."key", obs.station_id, r.station_id AS expected_station_id
FROM obs JOIN r ON r.city_key = obs."key"
WHERE r.station_id IS NOT NULL AND r.station_id <> '' AND obs.station_id IS DISTINCT FROM r.station_id
