-- Each distinct floor text with its numeric value.
SELECT floor,
       CASE WHEN floor = 'BV' THEN 0.0
            WHEN regexp_full_match(regexp_replace(replace(replace(floor, 'tr', ''), '½', '.5'), '^\s+|\s+$', '', 'g'),
                                   '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(regexp_replace(replace(replace(floor, 'tr', ''), '½', '.5'), '^\s+|\s+$', '', 'g') AS DOUBLE)
       END AS floor_value
FROM (SELECT DISTINCT floor FROM listing_rows WHERE floor IS NOT NULL)
