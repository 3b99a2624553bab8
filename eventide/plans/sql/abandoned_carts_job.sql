-- Carts that no purchase follows within 30 minutes; rows behind the 20 s watermark don't count.
WITH e AS (
    SELECT seq, min(arrival_ts) AS arrival_ts, min(device) AS device, min(event) AS event, min("time") AS t, min(product.name) AS product
    FROM app_events
    WHERE device IS NOT NULL AND event IN ('cart', 'purchase') AND "time" BETWEEN 0 AND 253402300799999
    GROUP BY seq
), w AS (
    SELECT *, max(t) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 20000 AS wm FROM e
), n AS (
    SELECT *, lag(t) OVER d AS t0, lag(event) OVER d AS event0, lead(t) OVER d AS t1, lead(event) OVER d AS event1
    FROM w WHERE wm IS NULL OR t > wm WINDOW d AS (PARTITION BY device ORDER BY t, seq)
), c AS (
    SELECT *, sum(CASE WHEN event0 = 'cart' AND t - t0 <= 1800000 THEN 0 ELSE 1 END) OVER (PARTITION BY device ORDER BY t, seq) AS cart
    FROM n WHERE event = 'cart'
)
SELECT device, min(t) AS start_ms, max(t) AS last_ms, count(*) AS adds, count(DISTINCT product) AS products
FROM c GROUP BY device, cart
HAVING NOT coalesce(bool_or(event1 = 'purchase' AND t1 - t <= 1800000), false)
