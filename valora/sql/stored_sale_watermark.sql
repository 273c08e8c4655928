-- The latest stored sale date, never before 2000-01-01.
SELECT GREATEST(COALESCE(MAX(CASE WHEN regexp_full_match(sold_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  THEN CAST(try_strptime(sold_date, '%Y-%m-%d') AS DATE) END), DATE '2000-01-01'),
                DATE '2000-01-01') AS watermark
FROM listing_rows WHERE link <> 'link'
