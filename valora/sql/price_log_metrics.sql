-- Error metrics of logged price predictions per model version.
WITH l AS (SELECT DISTINCT * FROM prediction_log WHERE model = 'price' AND label IS NOT NULL)
SELECT version, COUNT(*) AS n, AVG(abs(prediction - label)) AS mae,
       AVG(CASE WHEN label <> 0 THEN abs(prediction - label) / abs(label) END) AS mape,
       CASE WHEN VAR_POP(label) * COUNT(*) <> 0
            THEN 1 - SUM((prediction - label) ^ 2) / (VAR_POP(label) * COUNT(*)) END AS r2,
       sqrt(AVG((prediction - label) ^ 2)) AS rmse, COUNT(*) FILTER (WHERE label = 0) AS zero_labels
FROM l GROUP BY version
