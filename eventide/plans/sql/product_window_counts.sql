-- Product events per event, category, product and 5-minute window sliding by 1 minute.
WITH kept AS (
    SELECT event, product.category AS category, product.name AS product, "time" AS t
    FROM app_events
    WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL AND "time" IS NOT NULL
), win AS (
    SELECT event, category, product, (t - (t % 60000 + 60000) % 60000) - k * 60000 AS start_ms
    FROM kept, range(0, 5) AS r(k)
)
SELECT event, category, product, start_ms, start_ms + 300000 AS end_ms, count(*) AS cnt
FROM win
GROUP BY ALL
