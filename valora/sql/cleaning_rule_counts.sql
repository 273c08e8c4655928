-- Rows removed by each cleaning rule (first rule broken), in rule order, zero counts included.
WITH r AS (
  SELECT street_name, COALESCE(number, 1) AS number, area, sqm, rooms, final_price AS price,
         CASE WHEN regexp_full_match(sold_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(sold_date, '%Y-%m-%d') AS DATE) END AS sold_date,
         floor, year_built,
         CASE WHEN floor = 'BV' THEN 0.0
              WHEN regexp_full_match(regexp_replace(replace(replace(floor, 'tr', ''), '½', '.5'), '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(regexp_replace(replace(replace(floor, 'tr', ''), '½', '.5'), '^\s+|\s+$', '', 'g') AS DOUBLE)
         END AS floor_value
  FROM listing_rows),
reasons AS (
  SELECT CASE
    WHEN COALESCE(street_name = 'Adresssaknas', FALSE) THEN 'street_missing'
    WHEN COALESCE(number > 300, FALSE) THEN 'number_high'
    WHEN (CAST(area IS NULL AS INT) + CAST(street_name IS NULL AS INT) + CAST(sqm IS NULL AS INT)
          + CAST(rooms IS NULL AS INT) + CAST(price IS NULL AS INT) + CAST(sold_date IS NULL AS INT)
          + CAST(floor IS NULL AS INT) + CAST(year_built IS NULL AS INT)) >= 2
         OR floor IS NULL OR year_built IS NULL THEN 'too_many_nulls'
    WHEN floor_value IS NULL THEN 'floor_unparsable'
    WHEN COALESCE(floor_value > 36, FALSE) THEN 'floor_high'
    WHEN COALESCE(year_built < 1850, FALSE) THEN 'built_early'
    WHEN COALESCE(sold_date < DATE '2012-01-01', FALSE) THEN 'sold_early'
  END AS reason FROM r),
rules AS (SELECT * FROM (VALUES (1, 'street_missing'), (2, 'number_high'), (3, 'too_many_nulls'),
                                (4, 'floor_unparsable'), (5, 'floor_high'), (6, 'built_early'), (7, 'sold_early'))
          AS t(step, rule))
SELECT rules.step, rules.rule, CAST(COUNT(reasons.reason) AS BIGINT) AS rows
FROM rules LEFT JOIN reasons ON reasons.reason = rules.rule
GROUP BY rules.step, rules.rule
