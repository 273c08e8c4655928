-- Rows in, rows out, truncated percentage removed and known-coordinate hits of a cleaning run.
WITH clean AS (
WITH r AS (
  SELECT link, area, street_name, COALESCE(number, 1) AS number, sqm, rooms, final_price AS price,
         CASE WHEN regexp_full_match(sold_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(sold_date, '%Y-%m-%d') AS DATE) END AS sold_date,
         COALESCE(monthly_fee, 0.0) AS monthly_fee, COALESCE(monthly_cost, 0.0) AS monthly_cost, floor, year_built,
         COALESCE(brf, 'NoBRF') AS brf, COALESCE(agency, 'NoAgency') AS agency,
         CASE WHEN floor = 'BV' THEN 0.0
              WHEN regexp_full_match(regexp_replace(replace(replace(floor, 'tr', ''), '½', '.5'), '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(regexp_replace(replace(replace(floor, 'tr', ''), '½', '.5'), '^\s+|\s+$', '', 'g') AS DOUBLE)
         END AS floor_value
  FROM listing_rows)
SELECT link, area,
       replace(replace(replace(replace(replace(replace(street_name, '-', ''), chr(8203), ''), chr(160), ''),
               chr(8209), ''), chr(173), ''), chr(8204), '') AS street_name,
       number, sqm, rooms, price, sold_date, monthly_fee, monthly_cost, floor_value AS floor, year_built, brf, agency
FROM r
WHERE NOT COALESCE(street_name = 'Adresssaknas', FALSE)
  AND NOT COALESCE(number > 300, FALSE)
  AND (CAST(area IS NULL AS INT) + CAST(street_name IS NULL AS INT) + CAST(sqm IS NULL AS INT)
       + CAST(rooms IS NULL AS INT) + CAST(price IS NULL AS INT) + CAST(sold_date IS NULL AS INT)
       + CAST(floor IS NULL AS INT) + CAST(year_built IS NULL AS INT)) < 2
  AND floor IS NOT NULL AND year_built IS NOT NULL
  AND floor_value IS NOT NULL
  AND NOT COALESCE(floor_value > 36, FALSE)
  AND NOT COALESCE(year_built < 1850, FALSE)
  AND NOT COALESCE(sold_date < DATE '2012-01-01', FALSE)),
b AS (
  SELECT feature_id, street_name, CAST(round_even(number * 300.0, 0) AS INT) AS number,
         lat * (60.2 - 58.8) + 58.8 AS lat, lon * (19.1 - 17.5) + 17.5 AS lon
  FROM stored_features WHERE NOT (lat = 0 AND lon = 0)),
addr AS (SELECT street_name, number, arg_min(lat, feature_id) AS lat, arg_min(lon, feature_id) AS lon,
                MIN(feature_id) AS first_id FROM b GROUP BY street_name, number),
street AS (SELECT street_name, arg_max(lat, first_id) AS lat, arg_max(lon, first_id) AS lon FROM addr GROUP BY street_name),
maps AS (SELECT 'address' AS level, street_name, number, lat, lon FROM addr
         UNION ALL SELECT 'street', street_name, CAST(NULL AS INT), lat, lon FROM street),
k AS (
  SELECT l.link, l.street_clean, l.number, m.lat, m.lon
  FROM (SELECT link, replace(replace(replace(replace(replace(replace(street_name, '-', ''), chr(8203), ''), chr(160), ''), chr(8209), ''), chr(173), ''), chr(8204), '') AS street_clean, number FROM listing_rows WHERE link <> 'link') l
  LEFT JOIN maps m ON m.street_name = l.street_clean
     AND ((l.number IS NULL OR l.number < 1) AND m.level = 'street'
          OR NOT (l.number IS NULL OR l.number < 1) AND m.level = 'address' AND m.number = l.number))
SELECT (SELECT COUNT(*) FROM listing_rows) AS rows_in, (SELECT COUNT(*) FROM clean) AS rows_out,
       CAST(floor(100.0 * ((SELECT COUNT(*) FROM listing_rows) - (SELECT COUNT(*) FROM clean))
                  / (SELECT COUNT(*) FROM listing_rows)) AS INT) AS removed_percent,
       (SELECT COUNT(*) FROM k WHERE lat IS NOT NULL) AS known_hits
