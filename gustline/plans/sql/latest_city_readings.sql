-- The most recently arrived observation of every city.
WITH obs AS ({{decoded_observations}}),
picked AS (
  SELECT city, arg_max({'station_id': station_id, 'observation_time': observation_time, 'temperature_c': temperature_c,
                        'humidity_percent': humidity_percent, 'fetched_at': fetched_at, 'timestamp': "timestamp",
                        'partition': "partition", 'offset': "offset"},
                       {'t': "timestamp", 'p': "partition", 'o': "offset"}) AS r
  FROM obs WHERE city IS NOT NULL GROUP BY city
)
SELECT city, r.station_id, r.observation_time, r.temperature_c, r.humidity_percent, r.fetched_at, r."timestamp", r."partition", r."offset"
FROM picked
