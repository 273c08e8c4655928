-- 0-based rank codes of sex, port (binary order) and class (numeric order) among each column's distinct values.
WITH s AS (SELECT sex, CAST(ROW_NUMBER() OVER (ORDER BY sex COLLATE "C") - 1 AS INT) AS code
           FROM (SELECT DISTINCT sex FROM passengers WHERE sex IS NOT NULL)),
e AS (SELECT embarked, CAST(ROW_NUMBER() OVER (ORDER BY embarked COLLATE "C") - 1 AS INT) AS code
      FROM (SELECT DISTINCT embarked FROM passengers WHERE embarked IS NOT NULL)),
c AS (SELECT pclass, CAST(ROW_NUMBER() OVER (ORDER BY pclass) - 1 AS INT) AS code
      FROM (SELECT DISTINCT pclass FROM passengers WHERE pclass IS NOT NULL))
SELECT p.passenger_id, s.code AS sex_code, e.code AS embarked_code, c.code AS pclass_code
FROM passengers p LEFT JOIN s USING (sex) LEFT JOIN e USING (embarked) LEFT JOIN c USING (pclass)
