-- Point, active-alert and latest-observation request URLs for every monitored location.
WITH r AS ({{resolved_stations}})
SELECT city_key, 'point' AS kind, 'https://wx.example.net/points/' || lat::VARCHAR || ',' || lon::VARCHAR AS url FROM locations
UNION ALL
SELECT city_key, 'alerts', 'https://wx.example.net/alerts/active?point=' || lat::VARCHAR || ',' || lon::VARCHAR FROM locations
UNION ALL
SELECT city_key, 'observation', 'https://wx.example.net/stations/' || station_id || '/observations/latest' FROM r
WHERE station_id IS NOT NULL AND station_id <> ''
