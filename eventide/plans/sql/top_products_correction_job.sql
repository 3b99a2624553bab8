-- Top 3 product lists that late events change, as published and as corrected.
WITH kept AS (
    SELECT event, product.category AS category, product.name AS product, "time" AS t,
           max("time") OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20000 AS wm
    FROM app_events
    WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL AND "time" BETWEEN 0 AND 253402300799999
), win AS (
    SELECT event, category, product, wm, t - t % 60000 - k * 60000 AS start_ms FROM kept, range(0, 5) AS r(k)
), counts AS (
    SELECT event, category, product, start_ms, count(*) AS after,
           count(*) FILTER (NOT coalesce(start_ms + 299999 <= wm, false)) AS before
    FROM win GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event, category, start_ms ORDER BY after DESC, product NULLS FIRST) AS ra,
           row_number() OVER (PARTITION BY event, category, start_ms ORDER BY before DESC, product NULLS FIRST) AS rb
    FROM counts
), lists AS (
    SELECT event, category, start_ms, start_ms + 300000 AS end_ms,
           list({'product': product, 'cnt': before} ORDER BY rb) FILTER (rb <= 3 AND before > 0) AS published,
           list({'product': product, 'cnt': after} ORDER BY ra) FILTER (ra <= 3) AS corrected
    FROM ranked GROUP BY event, category, start_ms
)
SELECT * FROM lists WHERE published IS DISTINCT FROM corrected
