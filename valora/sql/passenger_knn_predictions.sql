-- 5-nearest-neighbour survival prediction of each test passenger, by brute force over all training passengers.
WITH p AS (SELECT DISTINCT * FROM passengers),
r AS (
  SELECT passenger_id, survived, CAST(pclass AS DOUBLE) AS pclass,
         CAST(CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS DOUBLE) AS sex, age,
         CAST(sibsp AS DOUBLE) AS sibsp, CAST(parch AS DOUBLE) AS parch, fare,
         CAST(CASE embarked WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS DOUBLE) AS embarked,
         CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
              THEN 'test' ELSE 'train' END AS split
  FROM p WHERE age IS NOT NULL AND sex IN ('male', 'female') AND embarked IN ('S', 'C', 'Q')),
d AS (
  SELECT q.passenger_id AS qid, t.passenger_id AS tid, t.survived AS label,
         (q.pclass - t.pclass) * (q.pclass - t.pclass) + (q.sex - t.sex) * (q.sex - t.sex)
         + (q.age - t.age) * (q.age - t.age) + (q.sibsp - t.sibsp) * (q.sibsp - t.sibsp)
         + (q.parch - t.parch) * (q.parch - t.parch) + (q.fare - t.fare) * (q.fare - t.fare)
         + (q.embarked - t.embarked) * (q.embarked - t.embarked) AS d2
  FROM r q, r t WHERE q.split = 'test' AND t.split = 'train'),
top AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY qid ORDER BY d2, tid) AS rn FROM d) WHERE rn <= 5),
votes AS (SELECT qid, label, COUNT(*) AS n FROM top GROUP BY qid, label)
SELECT qid AS passenger_id, CAST(label AS INT) AS prediction
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY qid ORDER BY n DESC, label) AS r FROM votes) WHERE r = 1
