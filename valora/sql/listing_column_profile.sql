-- Count, nulls, mean, sample deviation, minimum, exact quartiles and maximum per numeric raw column.
SELECT 'number' AS column, 'int' AS type, COUNT(number) AS count, COUNT(*) - COUNT(number) AS nulls,
       AVG(number) AS mean, STDDEV_SAMP(number) AS stddev, CAST(MIN(number) AS DOUBLE) AS min,
       quantile_cont(number, 0.25) AS q25, quantile_cont(number, 0.5) AS q50, quantile_cont(number, 0.75) AS q75,
       CAST(MAX(number) AS DOUBLE) AS max
FROM listing_rows
UNION ALL
SELECT 'sqm' AS column, 'double' AS type, COUNT(sqm) AS count, COUNT(*) - COUNT(sqm) AS nulls,
       AVG(sqm) AS mean, STDDEV_SAMP(sqm) AS stddev, CAST(MIN(sqm) AS DOUBLE) AS min,
       quantile_cont(sqm, 0.25) AS q25, quantile_cont(sqm, 0.5) AS q50, quantile_cont(sqm, 0.75) AS q75,
       CAST(MAX(sqm) AS DOUBLE) AS max
FROM listing_rows
UNION ALL
SELECT 'rooms' AS column, 'double' AS type, COUNT(rooms) AS count, COUNT(*) - COUNT(rooms) AS nulls,
       AVG(rooms) AS mean, STDDEV_SAMP(rooms) AS stddev, CAST(MIN(rooms) AS DOUBLE) AS min,
       quantile_cont(rooms, 0.25) AS q25, quantile_cont(rooms, 0.5) AS q50, quantile_cont(rooms, 0.75) AS q75,
       CAST(MAX(rooms) AS DOUBLE) AS max
FROM listing_rows
UNION ALL
SELECT 'final_price' AS column, 'double' AS type, COUNT(final_price) AS count, COUNT(*) - COUNT(final_price) AS nulls,
       AVG(final_price) AS mean, STDDEV_SAMP(final_price) AS stddev, CAST(MIN(final_price) AS DOUBLE) AS min,
       quantile_cont(final_price, 0.25) AS q25, quantile_cont(final_price, 0.5) AS q50, quantile_cont(final_price, 0.75) AS q75,
       CAST(MAX(final_price) AS DOUBLE) AS max
FROM listing_rows
UNION ALL
SELECT 'asking_price' AS column, 'double' AS type, COUNT(asking_price) AS count, COUNT(*) - COUNT(asking_price) AS nulls,
       AVG(asking_price) AS mean, STDDEV_SAMP(asking_price) AS stddev, CAST(MIN(asking_price) AS DOUBLE) AS min,
       quantile_cont(asking_price, 0.25) AS q25, quantile_cont(asking_price, 0.5) AS q50, quantile_cont(asking_price, 0.75) AS q75,
       CAST(MAX(asking_price) AS DOUBLE) AS max
FROM listing_rows
UNION ALL
SELECT 'price_change' AS column, 'double' AS type, COUNT(price_change) AS count, COUNT(*) - COUNT(price_change) AS nulls,
       AVG(price_change) AS mean, STDDEV_SAMP(price_change) AS stddev, CAST(MIN(price_change) AS DOUBLE) AS min,
       quantile_cont(price_change, 0.25) AS q25, quantile_cont(price_change, 0.5) AS q50, quantile_cont(price_change, 0.75) AS q75,
       CAST(MAX(price_change) AS DOUBLE) AS max
FROM listing_rows
UNION ALL
SELECT 'monthly_fee' AS column, 'double' AS type, COUNT(monthly_fee) AS count, COUNT(*) - COUNT(monthly_fee) AS nulls,
       AVG(monthly_fee) AS mean, STDDEV_SAMP(monthly_fee) AS stddev, CAST(MIN(monthly_fee) AS DOUBLE) AS min,
       quantile_cont(monthly_fee, 0.25) AS q25, quantile_cont(monthly_fee, 0.5) AS q50, quantile_cont(monthly_fee, 0.75) AS q75,
       CAST(MAX(monthly_fee) AS DOUBLE) AS max
FROM listing_rows
UNION ALL
SELECT 'monthly_cost' AS column, 'double' AS type, COUNT(monthly_cost) AS count, COUNT(*) - COUNT(monthly_cost) AS nulls,
       AVG(monthly_cost) AS mean, STDDEV_SAMP(monthly_cost) AS stddev, CAST(MIN(monthly_cost) AS DOUBLE) AS min,
       quantile_cont(monthly_cost, 0.25) AS q25, quantile_cont(monthly_cost, 0.5) AS q50, quantile_cont(monthly_cost, 0.75) AS q75,
       CAST(MAX(monthly_cost) AS DOUBLE) AS max
FROM listing_rows
UNION ALL
SELECT 'year_built' AS column, 'int' AS type, COUNT(year_built) AS count, COUNT(*) - COUNT(year_built) AS nulls,
       AVG(year_built) AS mean, STDDEV_SAMP(year_built) AS stddev, CAST(MIN(year_built) AS DOUBLE) AS min,
       quantile_cont(year_built, 0.25) AS q25, quantile_cont(year_built, 0.5) AS q50, quantile_cont(year_built, 0.75) AS q75,
       CAST(MAX(year_built) AS DOUBLE) AS max
FROM listing_rows
