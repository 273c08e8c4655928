-- The 20 most frequent agencies of the raw rows; ties by agency in binary order.
WITH c AS (SELECT agency, COUNT(*) AS count FROM listing_rows
           WHERE link <> 'link' AND agency IS NOT NULL GROUP BY agency)
SELECT agency, count, CAST(rank AS INT) AS rank FROM (
  SELECT agency, count, ROW_NUMBER() OVER (ORDER BY count DESC, agency COLLATE "C" ASC) AS rank FROM c)
WHERE rank <= 20
