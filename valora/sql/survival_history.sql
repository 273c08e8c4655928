-- The stored survival log plus the labelled rows of this run, duplicates kept.
WITH a AS (
  SELECT l.log_id, p.passenger_id, CAST(l.prediction AS INT) AS prediction, CAST(p.survived AS INT) AS label, l.logged_at
  FROM (SELECT DISTINCT * FROM prediction_log WHERE model = 'survival' AND subject_id IS NOT NULL) l
  JOIN (SELECT DISTINCT * FROM passengers) p ON l.subject_id = p.passenger_id)
SELECT 'history' AS source, log_id, CAST(prediction AS INT) AS prediction, CAST(label AS INT) AS label, logged_at
FROM prediction_log WHERE model = 'survival'
UNION ALL
SELECT 'new', log_id, prediction, label, logged_at FROM a
