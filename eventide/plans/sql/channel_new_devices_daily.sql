-- Per day and channel: devices seen starting for the first time, and startups the client marked new.
WITH s AS (
    SELECT CAST(epoch_ms("time") AS DATE) AS day, channel, nu,
           row_number() OVER (PARTITION BY device ORDER BY arrival_ts, seq) = 1 AS is_first
    FROM app_events
    WHERE event = 'startup' AND device IS NOT NULL AND "time" BETWEEN 0 AND 253402300799999
)
SELECT day, channel, count(*) FILTER (is_first) AS first_seen, count(*) FILTER (nu = 1) AS claimed_new
FROM s GROUP BY ALL
