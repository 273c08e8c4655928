-- The five most recent survival predictions of the log.
SELECT CAST(rank AS INT) AS rank, log_id, prediction, label, logged_at FROM (
  SELECT *, ROW_NUMBER() OVER (ORDER BY logged_at DESC, log_id DESC) AS rank
  FROM (SELECT DISTINCT * FROM prediction_log WHERE model = 'survival'))
WHERE rank <= 5
