-- Stored sale rows with size and rooms from their page's latest heading, where that has a decimal comma.
WITH p AS (
  SELECT regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*', '') AS path, fetched_at, page_id,
         regexp_extract(html, '<h4[^>]* class="([^"]* )?facts( [^"]*)?"[^>]*>([^<]*)', 3) AS facts
  FROM fetched_pages WHERE kind = 'listing' AND http_status = 200 AND html IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, page_id DESC) = 1),
n AS (
  SELECT path, TRY_CAST(replace(regexp_extract(facts, '([0-9]+([,.][0-9]+)?)[\s\x{a0}]*m²', 1), ',', '.') AS DOUBLE) AS new_sqm,
         TRY_CAST(replace(regexp_extract(facts, '([0-9]+([,.][0-9]+)?)[\s\x{a0}]*rum', 1), ',', '.') AS DOUBLE) AS new_rooms
  FROM p WHERE regexp_matches(facts, '[0-9],[0-9]') AND new_sqm IS NOT NULL AND new_rooms IS NOT NULL)
SELECT link, scraped_at, CASE WHEN n.path IS NULL THEN sqm ELSE new_sqm END AS sqm,
       CASE WHEN n.path IS NULL THEN rooms ELSE new_rooms END AS rooms,
       n.path IS NOT NULL AND (sqm IS DISTINCT FROM new_sqm OR rooms IS DISTINCT FROM new_rooms) AS changed
FROM listing_rows LEFT JOIN n ON link LIKE '%-%' AND n.path = substr(link, strpos(link, '-') + 1)
WHERE link IS DISTINCT FROM 'link'
