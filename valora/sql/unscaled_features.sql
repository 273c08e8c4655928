-- Stored features in natural units; the street number rounded half to even.
SELECT feature_id,
       CAST(round_even(number * 300.0 + 0.0, 0) AS INT) AS number,
       sqm * 790.0 + 10.0 AS sqm, rooms * 19.0 + 1.0 AS rooms, monthly_fee * 60000.0 AS monthly_fee,
       monthly_cost * 20000.0 AS monthly_cost, floor * 38.0 - 3.0 AS floor, year_built * 173.0 + 1850.0 AS year_built,
       lat * (60.2 - 58.8) + 58.8 AS lat, lon * (19.1 - 17.5) + 17.5 AS lon, gdp * (630.14 - 505.1) + 505.1 AS gdp,
       unemployment * (8.66 - 6.36) + 6.36 AS unemployment,
       CASE WHEN CAST(interest_rate AS VARCHAR) NOT ILIKE '%nan%' THEN interest_rate * (2.64 - (-0.5)) + (-0.5) END
         AS interest_rate,
       price * (70000000.0 - 150000.0) + 150000.0 AS price, sold_date * 15.0 + 2010.0 AS sold_date
FROM stored_features
