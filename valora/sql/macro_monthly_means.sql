-- Per series, the mean of each calendar month between its first and last month with a value; empty months null.
WITH m AS (
  SELECT series, CAST(date_trunc('month', date) AS DATE) AS month, AVG(value) AS value
  FROM macro_series GROUP BY 1, 2),
r AS (SELECT series, MIN(month) AS first, MAX(month) AS last FROM m WHERE value IS NOT NULL GROUP BY 1),
s AS (SELECT series, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM r)
SELECT s.series, s.month, m.value FROM s LEFT JOIN m USING (series, month)
