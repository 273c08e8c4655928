-- Bulk feature table: clean rows with month economy, gazetteer coordinates, all scaled.
WITH m AS (
  SELECT series, CAST(date_trunc('month', date) AS DATE) AS month, AVG(value) AS value
  FROM macro_series GROUP BY 1, 2),
r AS (SELECT series, MIN(month) AS first, MAX(month) AS last FROM m WHERE value IS NOT NULL GROUP BY 1),
s AS (SELECT series, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
v AS (SELECT s.series, s.month, m.value FROM s LEFT JOIN m USING (series, month)),
k AS (
  SELECT *,
    (SELECT MAX(b.month) FROM v b WHERE b.series = v.series AND b.month <= v.month AND b.value IS NOT NULL) AS m0,
    (SELECT MIN(a.month) FROM v a WHERE a.series = v.series AND a.month >= v.month AND a.value IS NOT NULL) AS m1
  FROM v),
i AS (
  SELECT k.series, k.month,
         COALESCE(k.value,
                  v0.value + (v1.value - v0.value) * date_diff('day', k.m0, k.month) / date_diff('day', k.m0, k.m1))
           AS value
  FROM k JOIN v v0 ON v0.series = k.series AND v0.month = k.m0
         JOIN v v1 ON v1.series = k.series AND v1.month = k.m1),
c AS (SELECT series, month, value,
             COALESCE(value - LAG(value) OVER (PARTITION BY series ORDER BY month), 0.0) AS change FROM i),
sp AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
macro AS (SELECT sp.month,
       MAX(CASE WHEN series = 'gdp' THEN value END) AS gdp,
       MAX(CASE WHEN series = 'gdp' THEN change END) AS gdp_change,
       MAX(CASE WHEN series = 'unemployment' THEN value END) AS unemployment,
       MAX(CASE WHEN series = 'unemployment' THEN change END) AS unemployment_change,
       MAX(CASE WHEN series = 'interest' THEN value END) AS interest_rate,
       MAX(CASE WHEN series = 'interest' THEN change END) AS interest_change
FROM sp LEFT JOIN c USING (month) GROUP BY sp.month),
clean AS (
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
g AS (SELECT street_name, number, arg_min(lat, address_id) AS lat, arg_min(lon, address_id) AS lon
      FROM gazetteer GROUP BY street_name, number),
e AS (
  SELECT c.link, c.area, c.street_name, c.brf, c.agency, CAST(c.number AS DOUBLE) AS number, c.sqm, c.rooms,
         c.monthly_fee, c.monthly_cost, c.floor, CAST(c.year_built AS DOUBLE) AS year_built,
         CASE WHEN g.lat IS NOT NULL THEN round_even(g.lat, 6) ELSE 0.0 END AS lat,
         CASE WHEN g.lat IS NOT NULL THEN round_even(g.lon, 6) ELSE 0.0 END AS lon,
         m.gdp, m.unemployment, m.interest_rate, c.price,
         year(c.sold_date) + month(c.sold_date) / 12.0 + day(c.sold_date) / 365.0 AS sold_date,
         CASE WHEN g.lat IS NOT NULL THEN 'found' ELSE 'miss' END AS geo_status
  FROM clean c
  LEFT JOIN macro m ON m.month = CAST(date_trunc('month', c.sold_date) AS DATE)
  LEFT JOIN g ON g.street_name = c.street_name
             AND g.number = CASE WHEN c.number IS NULL OR c.number < 1 THEN 0 ELSE c.number END)
SELECT link, area, street_name, brf, agency,
       CASE WHEN number IS NOT NULL THEN LEAST(GREATEST((number - (0.0)) / (300.0 - (0.0)), 0.0), 1.0) END AS number,
       CASE WHEN sqm IS NOT NULL THEN LEAST(GREATEST((sqm - (10.0)) / (800.0 - (10.0)), 0.0), 1.0) END AS sqm,
       CASE WHEN rooms IS NOT NULL THEN LEAST(GREATEST((rooms - (1.0)) / (20.0 - (1.0)), 0.0), 1.0) END AS rooms,
       CASE WHEN monthly_fee IS NOT NULL THEN LEAST(GREATEST((monthly_fee - (0.0)) / (60000.0 - (0.0)), 0.0), 1.0) END AS monthly_fee,
       CASE WHEN monthly_cost IS NOT NULL THEN LEAST(GREATEST((monthly_cost - (0.0)) / (20000.0 - (0.0)), 0.0), 1.0) END AS monthly_cost,
       CASE WHEN floor IS NOT NULL THEN LEAST(GREATEST((floor - (-3.0)) / (35.0 - (-3.0)), 0.0), 1.0) END AS floor,
       CASE WHEN year_built IS NOT NULL THEN LEAST(GREATEST((year_built - (1850.0)) / (2023.0 - (1850.0)), 0.0), 1.0) END AS year_built,
       CASE WHEN lat = 0 THEN 0.0 ELSE CASE WHEN lat IS NOT NULL THEN LEAST(GREATEST((lat - (58.8)) / (60.2 - (58.8)), 0.0), 1.0) END END AS lat,
       CASE WHEN lon = 0 THEN 0.0 ELSE CASE WHEN lon IS NOT NULL THEN LEAST(GREATEST((lon - (17.5)) / (19.1 - (17.5)), 0.0), 1.0) END END AS lon,
       CASE WHEN gdp IS NOT NULL THEN LEAST(GREATEST((gdp - (505.1)) / (630.14 - (505.1)), 0.0), 1.0) END AS gdp,
       CASE WHEN unemployment IS NOT NULL THEN LEAST(GREATEST((unemployment - (6.36)) / (8.66 - (6.36)), 0.0), 1.0) END AS unemployment,
       CASE WHEN interest_rate IS NOT NULL THEN LEAST(GREATEST((interest_rate - (-0.5)) / (2.64 - (-0.5)), 0.0), 1.0) END AS interest_rate,
       CASE WHEN price IS NOT NULL THEN LEAST(GREATEST((price - (150000.0)) / (70000000.0 - (150000.0)), 0.0), 1.0) END AS price,
       CASE WHEN sold_date IS NOT NULL THEN LEAST(GREATEST((sold_date - (2010.0)) / (2025.0 - (2010.0)), 0.0), 1.0) END AS sold_date,
       geo_status
FROM e
