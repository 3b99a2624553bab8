-- Every purchase with its device's last startup at or before it.
WITH e AS (
    SELECT DISTINCT seq, device, "time" AS t, event, channel
    FROM app_events WHERE device IS NOT NULL AND "time" >= 0 AND event IN ('purchase', 'startup')
)
SELECT p.seq, p.device, p.t AS "time", s.seq AS launch_seq, s.channel, p.t - s.t AS lag_ms
FROM e p LEFT JOIN e s ON s.event = 'startup' AND s.device = p.device AND s.t <= p.t
WHERE p.event = 'purchase'
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY s.t DESC NULLS LAST, s.seq DESC) = 1
