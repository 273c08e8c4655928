-- Fetched pages in page-id order cut into 10 contiguous shards: shard = floor(pos * 10 / N).
SELECT page_id, url, CAST(floor((ROW_NUMBER() OVER (ORDER BY page_id) - 1) * 10 / COUNT(*) OVER ()) AS INT) AS shard
FROM fetched_pages
