-- Residual and absolute share of the label of each labelled price prediction.
SELECT log_id, version, label, prediction, prediction - label AS residual,
       CASE WHEN label <> 0 THEN abs(prediction - label) / abs(label) END AS abs_pct_error
FROM (SELECT DISTINCT * FROM prediction_log) WHERE model = 'price' AND label IS NOT NULL
