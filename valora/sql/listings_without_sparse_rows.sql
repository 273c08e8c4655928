-- Filled listing rows without those holding two or more nulls or no floor or build year.
WITH r AS (
  SELECT link, area, street_name, number, sqm, rooms, final_price AS price,
         CASE WHEN regexp_full_match(sold_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(sold_date, '%Y-%m-%d') AS DATE) END AS sold_date,
         monthly_fee, monthly_cost, floor, year_built, brf, agency
  FROM listing_rows),
f AS (
  SELECT link, area, street_name, COALESCE(number, 1) AS number, sqm, rooms, price, sold_date,
         COALESCE(monthly_fee, 0.0) AS monthly_fee, COALESCE(monthly_cost, 0.0) AS monthly_cost, floor, year_built,
         COALESCE(brf, 'NoBRF') AS brf, COALESCE(agency, 'NoAgency') AS agency
  FROM r)
SELECT * FROM f
WHERE (CAST(area IS NULL AS INT) + CAST(street_name IS NULL AS INT) + CAST(sqm IS NULL AS INT)
       + CAST(rooms IS NULL AS INT) + CAST(price IS NULL AS INT) + CAST(sold_date IS NULL AS INT)
       + CAST(floor IS NULL AS INT) + CAST(year_built IS NULL AS INT)) < 2
  AND floor IS NOT NULL AND year_built IS NOT NULL
