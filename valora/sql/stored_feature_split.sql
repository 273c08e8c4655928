-- Stored features in write order: the last ceil(20%) are the test set.
SELECT feature_id, CASE WHEN rn > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM (SELECT feature_id, ROW_NUMBER() OVER (ORDER BY feature_id) AS rn, COUNT(*) OVER () AS n FROM stored_features)
