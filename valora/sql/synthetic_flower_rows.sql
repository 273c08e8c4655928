-- Synthetic flowers: a class picked evenly from md5('42:class:<row_id>'), then uniform measurements in its bounds;
-- as many rows as the variety model has distinct logged predictions.
WITH n AS (SELECT COUNT(DISTINCT log_id) AS n FROM prediction_log WHERE model = 'variety'),
r AS (SELECT range, CAST(LEAST(floor((CAST(('0x' || substr(md5('42:class:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 3), 2) AS INT) AS pick FROM n, range(n.n))
SELECT range AS row_id,
       CASE pick WHEN 0 THEN CAST(4.5 AS DOUBLE) + CAST(1.5 AS DOUBLE) * (CAST(('0x' || substr(md5('42:sepal_length:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) WHEN 1 THEN CAST(4.5 AS DOUBLE) + CAST(3.0 AS DOUBLE) * (CAST(('0x' || substr(md5('42:sepal_length:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) WHEN 2 THEN CAST(5.5 AS DOUBLE) + CAST(2.5 AS DOUBLE) * (CAST(('0x' || substr(md5('42:sepal_length:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) END AS sepal_length,
       CASE pick WHEN 0 THEN CAST(2.3 AS DOUBLE) + CAST(2.2 AS DOUBLE) * (CAST(('0x' || substr(md5('42:sepal_width:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) WHEN 1 THEN CAST(2.1 AS DOUBLE) + CAST(1.4 AS DOUBLE) * (CAST(('0x' || substr(md5('42:sepal_width:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) WHEN 2 THEN CAST(2.2 AS DOUBLE) + CAST(1.5999999999999996 AS DOUBLE) * (CAST(('0x' || substr(md5('42:sepal_width:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) END AS sepal_width,
       CASE pick WHEN 0 THEN CAST(1.2 AS DOUBLE) + CAST(0.8 AS DOUBLE) * (CAST(('0x' || substr(md5('42:petal_length:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) WHEN 1 THEN CAST(3.1 AS DOUBLE) + CAST(2.4 AS DOUBLE) * (CAST(('0x' || substr(md5('42:petal_length:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) WHEN 2 THEN CAST(4.5 AS DOUBLE) + CAST(2.5 AS DOUBLE) * (CAST(('0x' || substr(md5('42:petal_length:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) END AS petal_length,
       CASE pick WHEN 0 THEN CAST(0.3 AS DOUBLE) + CAST(0.39999999999999997 AS DOUBLE) * (CAST(('0x' || substr(md5('42:petal_width:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) WHEN 1 THEN CAST(1.0 AS DOUBLE) + CAST(0.8 AS DOUBLE) * (CAST(('0x' || substr(md5('42:petal_width:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) WHEN 2 THEN CAST(1.4 AS DOUBLE) + CAST(1.1 AS DOUBLE) * (CAST(('0x' || substr(md5('42:petal_width:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) END AS petal_width,
       CASE pick WHEN 0 THEN 'Setosa' WHEN 1 THEN 'Versicolor' ELSE 'Virginica' END AS variety
FROM r
