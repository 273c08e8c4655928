-- Renamed listing rows that break no validity rule; a null or unparsable value passes.
WITH r AS (
  SELECT link, area, street_name, number, sqm, rooms, final_price AS price,
         CASE WHEN regexp_full_match(sold_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(sold_date, '%Y-%m-%d') AS DATE) END AS sold_date,
         monthly_fee, monthly_cost, floor, year_built, brf, agency,
         CASE WHEN floor = 'BV' THEN 0.0
              WHEN regexp_full_match(regexp_replace(replace(replace(floor, 'tr', ''), '½', '.5'), '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(regexp_replace(replace(replace(floor, 'tr', ''), '½', '.5'), '^\s+|\s+$', '', 'g') AS DOUBLE)
         END AS floor_value
  FROM listing_rows)
SELECT link, area, street_name, number, sqm, rooms, price, sold_date, monthly_fee, monthly_cost, floor, year_built,
       brf, agency
FROM r
WHERE NOT COALESCE(street_name = 'Adresssaknas', FALSE)
  AND NOT COALESCE(number > 300, FALSE)
  AND NOT COALESCE(floor_value > 36, FALSE)
  AND NOT COALESCE(year_built < 1850, FALSE)
  AND NOT COALESCE(sold_date < DATE '2012-01-01', FALSE)
