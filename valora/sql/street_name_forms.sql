-- Each distinct street name with hyphens and invisible or no-break characters removed.
SELECT street_name,
       replace(replace(replace(replace(replace(replace(street_name, '-', ''), chr(8203), ''), chr(160), ''),
               chr(8209), ''), chr(173), ''), chr(8204), '') AS street_clean
FROM (SELECT DISTINCT street_name FROM listing_rows WHERE street_name IS NOT NULL)
