-- Per-class precision, recall, F1 and support with macro and weighted means and accuracy.
WITH l AS (SELECT DISTINCT log_id, model, CAST(label AS INT) AS label, CAST(prediction AS INT) AS prediction
      FROM prediction_log WHERE model IN ('survival', 'variety') AND label IS NOT NULL),
classes AS (SELECT DISTINCT model, label AS c FROM l UNION SELECT DISTINCT model, prediction FROM l),
grid AS (SELECT a.model, a.c AS label, b.c AS prediction FROM classes a JOIN classes b ON a.model = b.model),
pairs AS (SELECT model, label, prediction, COUNT(*) AS n FROM l GROUP BY ALL),
cm AS (SELECT grid.model, grid.label, grid.prediction, COALESCE(pairs.n, 0) AS count
       FROM grid LEFT JOIN pairs USING (model, label, prediction)),
per AS (
  SELECT model, label AS c,
         SUM(count) FILTER (WHERE label = prediction) AS tp, SUM(count) AS support,
         (SELECT SUM(count) FROM cm x WHERE x.model = cm.model AND x.prediction = cm.label) AS predicted
  FROM cm GROUP BY model, label),
m AS (
  SELECT model, c, support, tp,
         CASE WHEN predicted <> 0 THEN tp / predicted ELSE 0.0 END AS precision,
         CASE WHEN support <> 0 THEN tp / support ELSE 0.0 END AS recall
  FROM per),
f AS (SELECT *, CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM m),
t AS (SELECT model, SUM(support) AS total, SUM(tp) AS correct FROM f GROUP BY model)
SELECT model, CAST(c AS VARCHAR) AS class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT f.model, 'macro avg', AVG(precision), AVG(recall), AVG(f1), CAST(MAX(t.total) AS BIGINT)
FROM f JOIN t USING (model) GROUP BY f.model
UNION ALL
SELECT f.model, 'weighted avg', SUM(precision * support) / MAX(t.total), SUM(recall * support) / MAX(t.total),
       SUM(f1 * support) / MAX(t.total), CAST(MAX(t.total) AS BIGINT)
FROM f JOIN t USING (model) GROUP BY f.model
UNION ALL
SELECT model, 'accuracy', NULL, NULL, correct / total, CAST(total AS BIGINT) FROM t
