-- Devices by day, os and channel of their first launch, and how many launch again 1, 7 and 30 days later.
WITH a AS (
    SELECT *, CAST(epoch_ms("time") AS DATE) AS day
    FROM app_launches WHERE device IS NOT NULL AND "time" BETWEEN 0 AND 253402300799999
), f AS (
    SELECT device, day, os, channel FROM a
    QUALIFY row_number() OVER (PARTITION BY device ORDER BY "time", launch_id) = 1
), d AS (SELECT DISTINCT device, day FROM a)
SELECT f.day AS cohort_day, os, channel, count(DISTINCT f.device) AS devices,
       count(*) FILTER (d.day = f.day + 1) AS returned_1,
       count(*) FILTER (d.day = f.day + 7) AS returned_7,
       count(*) FILTER (d.day = f.day + 30) AS returned_30
FROM f JOIN d USING (device) GROUP BY ALL
