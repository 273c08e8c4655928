-- Stored features with coordinates, NaN as null (compared as text: Parquet column statistics hide NaN), the last fifth in write order for testing.
WITH r AS (SELECT *, row_number() OVER (ORDER BY feature_id) AS pos, count(*) OVER () AS n
           FROM stored_features WHERE NOT (lat = 0 AND lon = 0))
SELECT feature_id, street_name, agency,
       CAST(NULLIF(CAST(number AS VARCHAR), 'nan') AS DOUBLE) AS number,
       CAST(NULLIF(CAST(sqm AS VARCHAR), 'nan') AS DOUBLE) AS sqm,
       CAST(NULLIF(CAST(rooms AS VARCHAR), 'nan') AS DOUBLE) AS rooms,
       CAST(NULLIF(CAST(monthly_fee AS VARCHAR), 'nan') AS DOUBLE) AS monthly_fee,
       CAST(NULLIF(CAST(monthly_cost AS VARCHAR), 'nan') AS DOUBLE) AS monthly_cost,
       CAST(NULLIF(CAST(floor AS VARCHAR), 'nan') AS DOUBLE) AS floor,
       CAST(NULLIF(CAST(year_built AS VARCHAR), 'nan') AS DOUBLE) AS year_built,
       CAST(NULLIF(CAST(lat AS VARCHAR), 'nan') AS DOUBLE) AS lat,
       CAST(NULLIF(CAST(lon AS VARCHAR), 'nan') AS DOUBLE) AS lon,
       CAST(NULLIF(CAST(gdp AS VARCHAR), 'nan') AS DOUBLE) AS gdp,
       CAST(NULLIF(CAST(unemployment AS VARCHAR), 'nan') AS DOUBLE) AS unemployment,
       CAST(NULLIF(CAST(interest_rate AS VARCHAR), 'nan') AS DOUBLE) AS interest_rate,
       CAST(NULLIF(CAST(sold_date AS VARCHAR), 'nan') AS DOUBLE) AS sold_date,
       CAST(NULLIF(CAST(price AS VARCHAR), 'nan') AS DOUBLE) AS price,
       CASE WHEN pos > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM r
