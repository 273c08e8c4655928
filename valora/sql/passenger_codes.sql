-- Sex and port codes of every passenger row; unknown values null.
SELECT passenger_id,
       CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex_code,
       CASE embarked WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 END AS embarked_code
FROM passengers
