-- Counts of true against predicted labels per classification model, zero cells included.
WITH l AS (SELECT DISTINCT log_id, model, CAST(label AS INT) AS label, CAST(prediction AS INT) AS prediction
      FROM prediction_log WHERE model IN ('survival', 'variety') AND label IS NOT NULL),
classes AS (SELECT DISTINCT model, label AS c FROM l UNION SELECT DISTINCT model, prediction FROM l),
grid AS (SELECT a.model, a.c AS label, b.c AS prediction FROM classes a JOIN classes b ON a.model = b.model),
pairs AS (SELECT model, label, prediction, COUNT(*) AS n FROM l GROUP BY ALL),
cm AS (SELECT grid.model, grid.label, grid.prediction, COALESCE(pairs.n, 0) AS count
       FROM grid LEFT JOIN pairs USING (model, label, prediction))
SELECT model, label, prediction, count FROM cm
