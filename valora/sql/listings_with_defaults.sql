-- Renamed listing rows with missing fees, number, association and agency filled.
WITH r AS (
  SELECT link, area, street_name, number, sqm, rooms, final_price AS price,
         CASE WHEN regexp_full_match(sold_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(sold_date, '%Y-%m-%d') AS DATE) END AS sold_date,
         monthly_fee, monthly_cost, floor, year_built, brf, agency
  FROM listing_rows)
SELECT link, area, street_name, COALESCE(number, 1) AS number, sqm, rooms, price, sold_date,
       COALESCE(monthly_fee, 0.0) AS monthly_fee, COALESCE(monthly_cost, 0.0) AS monthly_cost, floor, year_built,
       COALESCE(brf, 'NoBRF') AS brf, COALESCE(agency, 'NoAgency') AS agency
FROM r
