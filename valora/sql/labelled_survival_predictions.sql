-- Logged survival predictions paired with the passengers' true labels.
WITH a AS (
  SELECT l.log_id, p.passenger_id, CAST(l.prediction AS INT) AS prediction, CAST(p.survived AS INT) AS label, l.logged_at
  FROM (SELECT DISTINCT * FROM prediction_log WHERE model = 'survival' AND subject_id IS NOT NULL) l
  JOIN (SELECT DISTINCT * FROM passengers) p ON l.subject_id = p.passenger_id)
SELECT * FROM a
