-- Devices first starting the app on each UTC day (first startup in arrival order), and how many start again 1 and 7 days later.
WITH starts AS (
    SELECT device, CAST(make_timestamp("time" * 1000) AS DATE) AS day,
           row_number() OVER (PARTITION BY device ORDER BY arrival_ts, seq) AS rn
    FROM app_events
    WHERE event = 'startup' AND device IS NOT NULL AND "time" IS NOT NULL
), firsts AS (
    SELECT device, day AS first_day FROM starts WHERE rn = 1
), active AS (
    SELECT DISTINCT device, day FROM starts
)
SELECT f.first_day,
       count(*) FILTER (WHERE a.day = f.first_day) AS cohort,
       count(*) FILTER (WHERE a.day = f.first_day + 1) AS day1,
       count(*) FILTER (WHERE a.day = f.first_day + 7) AS day7
FROM active a JOIN firsts f USING (device)
GROUP BY f.first_day
