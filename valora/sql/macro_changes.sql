-- Interpolated monthly series with the change from the previous month (0 for the first).
WITH m AS (
  SELECT series, CAST(date_trunc('month', date) AS DATE) AS month, AVG(value) AS value
  FROM macro_series GROUP BY 1, 2),
r AS (SELECT series, MIN(month) AS first, MAX(month) AS last FROM m WHERE value IS NOT NULL GROUP BY 1),
s AS (SELECT series, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
v AS (SELECT s.series, s.month, m.value FROM s LEFT JOIN m USING (series, month)),
k AS (
  SELECT *,
    (SELECT MAX(b.month) FROM v b WHERE b.series = v.series AND b.month <= v.month AND b.value IS NOT NULL) AS m0,
    (SELECT MIN(a.month) FROM v a WHERE a.series = v.series AND a.month >= v.month AND a.value IS NOT NULL) AS m1
  FROM v),
i AS (
  SELECT k.series, k.month,
         COALESCE(k.value,
                  v0.value + (v1.value - v0.value) * date_diff('day', k.m0, k.month) / date_diff('day', k.m0, k.m1))
           AS value
  FROM k JOIN v v0 ON v0.series = k.series AND v0.month = k.m0
         JOIN v v1 ON v1.series = k.series AND v1.month = k.m1)
SELECT series, month, value,
       COALESCE(value - LAG(value) OVER (PARTITION BY series ORDER BY month), 0.0) AS change
FROM i
