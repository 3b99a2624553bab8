-- Every startup event, flagged 1 on its device's first startup in arrival order.
SELECT seq, device, arrival_ts, nu,
       CAST(CASE WHEN row_number() OVER (PARTITION BY device ORDER BY arrival_ts, seq) = 1 THEN 1 ELSE 0 END AS INTEGER) AS nu1
FROM app_events
WHERE event = 'startup' AND device IS NOT NULL
