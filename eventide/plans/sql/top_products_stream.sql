-- Top 3 products per window of the streamed events under the 20 s per-row watermark rule.
WITH kept AS (
    SELECT event, product.category AS category, product.name AS product, "time" AS t, arrival_ts, seq
    FROM app_events
    WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL AND "time" IS NOT NULL
), marked AS (
    SELECT *, max(t) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20000 AS wm
    FROM kept
), win AS (
    SELECT event, category, product, (t - (t % 60000 + 60000) % 60000) - k * 60000 AS start_ms, wm
    FROM marked, range(0, 5) AS r(k)
), counts AS (
    SELECT event, category, product, start_ms, count(*) AS cnt
    FROM win WHERE wm IS NULL OR start_ms + 300000 - 1 > wm
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event, category, start_ms
                                 ORDER BY cnt DESC, product ASC NULLS FIRST) AS rnk
    FROM counts
)
SELECT event, category, product, start_ms, start_ms + 300000 AS end_ms, cnt, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= 3
