-- Cleaned listings per build year, years numbered in order.
WITH c AS (-- Valid, typed listing records after the cleaning rules, street names normalized.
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
  AND NOT COALESCE(sold_date < DATE '2012-01-01', FALSE))
SELECT year_built, count(*) AS count, CAST(row_number() OVER (ORDER BY year_built) AS INT) AS pos FROM c GROUP BY year_built
