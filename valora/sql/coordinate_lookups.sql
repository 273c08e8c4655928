-- Address- and street-level coordinate lookups from stored features, failures left out.
WITH b AS (
  SELECT feature_id, street_name, CAST(round_even(number * 300.0, 0) AS INT) AS number,
         lat * (60.2 - 58.8) + 58.8 AS lat, lon * (19.1 - 17.5) + 17.5 AS lon
  FROM stored_features WHERE NOT (lat = 0 AND lon = 0)),
addr AS (SELECT street_name, number, arg_min(lat, feature_id) AS lat, arg_min(lon, feature_id) AS lon,
                MIN(feature_id) AS first_id FROM b GROUP BY street_name, number),
street AS (SELECT street_name, arg_max(lat, first_id) AS lat, arg_max(lon, first_id) AS lon FROM addr GROUP BY street_name),
maps AS (SELECT 'address' AS level, street_name, number, lat, lon FROM addr
         UNION ALL SELECT 'street', street_name, CAST(NULL AS INT), lat, lon FROM street)
SELECT * FROM maps
