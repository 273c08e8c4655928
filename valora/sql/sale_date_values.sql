-- Each distinct valid sale date encoded as year + month/12 + day/365.
WITH d AS (
  SELECT DISTINCT CAST(try_strptime(sold_date, '%Y-%m-%d') AS DATE) AS sold_date
  FROM listing_rows WHERE regexp_full_match(sold_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT sold_date, year(sold_date) + month(sold_date) / 12.0 + day(sold_date) / 365.0 AS value
FROM d WHERE sold_date IS NOT NULL
