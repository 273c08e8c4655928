-- Concatenated listing shards without repeated header lines.
SELECT * FROM listing_rows WHERE link IS DISTINCT FROM 'link'
