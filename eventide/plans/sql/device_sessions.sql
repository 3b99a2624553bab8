-- Per-device sessions with a 30-minute inactivity gap; copies (same seq) count once.
WITH d AS (
    SELECT DISTINCT ON (seq) seq, device, "time" AS t, event, product.name AS pname
    FROM app_events
    WHERE device IS NOT NULL AND "time" IS NOT NULL
), g AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800000 THEN 1 ELSE 0 END AS nw
    FROM d WINDOW w AS (PARTITION BY device ORDER BY t)
), s AS (
    SELECT *, sum(nw) OVER (PARTITION BY device ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT device, min(t) AS start_ms, max(t) + 1800000 AS end_ms, count(*) AS events,
       count(*) FILTER (WHERE event = 'startup') AS startups, count(DISTINCT pname) AS products
FROM s
GROUP BY device, sid
