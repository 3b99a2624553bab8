-- Users with an age band (below 20, 30, 40, older; null age in band 0).
SELECT id, name, age,
       CASE WHEN age IS NULL OR age < 20 THEN 0 WHEN age < 30 THEN 1 WHEN age < 40 THEN 2 ELSE 3 END AS band
FROM users
