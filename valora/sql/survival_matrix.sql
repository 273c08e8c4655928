-- All-time confusion matrix of the survival log over {0, 1} x {0, 1}, published only once both classes are predicted.
WITH l AS (SELECT DISTINCT log_id, CAST(label AS INT) AS label, CAST(prediction AS INT) AS prediction
           FROM prediction_log WHERE model = 'survival' AND label IS NOT NULL),
grid AS (SELECT a AS label, b AS prediction FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(b)),
c AS (SELECT label, prediction, COUNT(*) AS n FROM l GROUP BY ALL)
SELECT grid.label, grid.prediction, CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM grid LEFT JOIN c USING (label, prediction)
WHERE (SELECT COUNT(DISTINCT prediction) FROM l) >= 2
