-- Active devices per week: new, kept from the week before, back after a break, and lost.
WITH a AS (
    SELECT DISTINCT device, CAST(date_trunc('week', epoch_ms("time")) AS DATE) AS week
    FROM app_launches WHERE device IS NOT NULL AND "time" BETWEEN 0 AND 253402300799999
), f AS (SELECT device, min(week) AS first FROM a GROUP BY device)
SELECT a.week, count(*) AS active,
       count(*) FILTER (a.week = f.first) AS new_devices,
       count(p.device) AS kept,
       count(*) FILTER (a.week > f.first AND p.device IS NULL) AS returned,
       (SELECT count(*) FROM a x WHERE x.week = a.week - 7 AND NOT EXISTS (
           SELECT 1 FROM a y WHERE y.device = x.device AND y.week = x.week + 7)) AS lost
FROM a JOIN f USING (device) LEFT JOIN a p ON p.device = a.device AND p.week = a.week - 7
GROUP BY a.week
