-- Raw listing rows with unused columns dropped, the price renamed and sale dates parsed.
SELECT link, area, street_name, number, sqm, rooms, final_price AS price,
       CASE WHEN regexp_full_match(sold_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(sold_date, '%Y-%m-%d') AS DATE) END AS sold_date,
       monthly_fee, monthly_cost, floor, year_built, brf, agency
FROM listing_rows
