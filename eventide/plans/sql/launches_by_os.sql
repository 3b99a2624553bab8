-- Startup events by raw os and nu.
SELECT os, nu, count(*) AS cnt
FROM app_events
WHERE event = 'startup'
GROUP BY ALL
