-- First validation error of each valuation request, or null when valid.
SELECT request_id, CASE
  WHEN street_name IS NULL OR street_name = '' THEN 'Street name is empty'
  WHEN regexp_matches(street_name, '[0-9]') THEN 'Only letters are allowed in street name'
  WHEN number IS NULL THEN 'Street number is missing'
  WHEN number < 0 THEN 'Street number is too low'
  WHEN number > 300 THEN 'Street number is too high'
  WHEN sqm IS NULL THEN 'Size of the apartment in square meters is missing'
  WHEN sqm < 10 THEN 'Size of the apartment in square meters is too low'
  WHEN sqm > 800 THEN 'Size of the apartment in square meters is too high'
  WHEN rooms IS NULL THEN 'Number of rooms is missing'
  WHEN rooms < 1 THEN 'Number of rooms is too low'
  WHEN rooms > 20 THEN 'Number of rooms is too high'
  WHEN monthly_fee IS NULL THEN 'Monthly fee is missing'
  WHEN monthly_fee < 0 THEN 'Monthly fee is too low'
  WHEN monthly_fee > 60000 THEN 'Monthly fee is too high'
  WHEN monthly_cost IS NULL THEN 'Monthly operating cost is missing'
  WHEN monthly_cost < 0 THEN 'Monthly operating cost is too low'
  WHEN monthly_cost > 20000 THEN 'Monthly operating cost is too high'
  WHEN floor IS NULL THEN 'Floor is missing'
  WHEN floor < -3 THEN 'Floor is too low'
  WHEN floor > 35 THEN 'Floor is too high'
  WHEN year_built IS NULL THEN 'Year built is missing'
  WHEN year_built < 1850 THEN 'Year built is too low'
  WHEN year_built > 2023 THEN 'Year built is too high'
  END AS error
FROM valuation_requests
