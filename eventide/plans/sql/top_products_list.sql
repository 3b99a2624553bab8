-- Top 3 products per event, category and sliding 5-minute window, as one ordered list.
WITH kept AS (
    SELECT event, product.category AS category, product.name AS product, "time" AS t
    FROM app_events
    WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL AND "time" IS NOT NULL
), win AS (
    SELECT event, category, product, (t - (t % 60000 + 60000) % 60000) - k * 60000 AS start_ms
    FROM kept, range(0, 5) AS r(k)
), counts AS (
    SELECT event, category, product, start_ms, count(*) AS cnt FROM win GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event, category, start_ms
                                 ORDER BY cnt DESC, product ASC NULLS FIRST) AS rnk
    FROM counts
)
SELECT event, category, start_ms, start_ms + 300000 AS end_ms,
       list({'product': product, 'cnt': cnt} ORDER BY rnk) AS top
FROM ranked WHERE rnk <= 3
GROUP BY event, category, start_ms
