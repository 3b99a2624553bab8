-- Each device's attributes as of its latest event time (ties: greater seq).
SELECT device, seq, "time", event, os, version, ip
FROM (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY "time" DESC, seq DESC) AS rn
    FROM app_events
    WHERE device IS NOT NULL AND "time" IS NOT NULL
)
WHERE rn = 1
