-- Per UTC day and os: startups, client-claimed new startups, first-seen devices.
WITH k AS (
    SELECT *, CAST(make_timestamp("time" * 1000) AS DATE) AS day,
           row_number() OVER (PARTITION BY device ORDER BY arrival_ts, seq) AS rn
    FROM app_events
    WHERE event = 'startup' AND device IS NOT NULL AND "time" IS NOT NULL
)
SELECT day, os, count(*) AS startups,
       count(*) FILTER (WHERE nu = 1) AS claimed_new,
       count(*) FILTER (WHERE rn = 1) AS first_seen
FROM k
GROUP BY day, os
