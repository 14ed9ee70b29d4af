-- Observation messages sent more than once with new offsets.
WITH r AS (SELECT DISTINCT "partition", "offset", "key", "value", "timestamp"::TIMESTAMP AS ts FROM weather_data)
SELECT decode(any_value("key")) AS "key", count(*) AS copies,
       min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset,
       arg_min(ts, {'p': "partition", 'o': "offset"}) AS first_timestamp
FROM r GROUP BY "key", "value" HAVING count(*) >= 2
