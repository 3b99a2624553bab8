-- Distinct active devices per UTC day, and over the 7 and 30 days that end with it.
WITH a AS (
    SELECT DISTINCT device, CAST(epoch_ms("time") AS DATE) AS day
    FROM app_launches WHERE device IS NOT NULL AND "time" BETWEEN 0 AND 253402300799999
), days AS (SELECT DISTINCT day FROM a)
SELECT d.day,
       count(DISTINCT a.device) FILTER (a.day = d.day) AS daily,
       count(DISTINCT a.device) FILTER (a.day > d.day - 7) AS weekly,
       count(DISTINCT a.device) AS monthly
FROM days d JOIN a ON a.day <= d.day AND a.day > d.day - 30
GROUP BY d.day
