-- Product events flagged late when all their sliding windows had closed on arrival.
WITH k AS (
    SELECT seq, "time" AS t, arrival_ts
    FROM app_events
    WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL AND "time" IS NOT NULL
), w AS (
    SELECT *, max(t) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20000 AS wm
    FROM k
)
SELECT seq, t AS "time", arrival_ts,
       coalesce((t - ((t % 60000) + 60000) % 60000) + 300000 - 1 <= wm, false) AS is_late
FROM w
