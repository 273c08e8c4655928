-- Valuation request fields scaled to [0, 1] with the fixed bounds, clamped.
SELECT request_id,
       CASE WHEN number IS NOT NULL THEN LEAST(GREATEST((number - 0.0) / 300.0, 0.0), 1.0) END AS number,
       CASE WHEN sqm IS NOT NULL AND NOT isnan(sqm) THEN LEAST(GREATEST((sqm - 10.0) / 790.0, 0.0), 1.0) END AS sqm,
       CASE WHEN rooms IS NOT NULL AND NOT isnan(rooms) THEN LEAST(GREATEST((rooms - 1.0) / 19.0, 0.0), 1.0) END AS rooms,
       CASE WHEN monthly_fee IS NOT NULL AND NOT isnan(monthly_fee)
            THEN LEAST(GREATEST((monthly_fee - 0.0) / 60000.0, 0.0), 1.0) END AS monthly_fee,
       CASE WHEN monthly_cost IS NOT NULL AND NOT isnan(monthly_cost)
            THEN LEAST(GREATEST((monthly_cost - 0.0) / 20000.0, 0.0), 1.0) END AS monthly_cost,
       CASE WHEN floor IS NOT NULL AND NOT isnan(floor) THEN LEAST(GREATEST((floor + 3.0) / 38.0, 0.0), 1.0) END AS floor,
       CASE WHEN year_built IS NOT NULL THEN LEAST(GREATEST((year_built - 1850.0) / 173.0, 0.0), 1.0) END AS year_built
FROM valuation_requests
