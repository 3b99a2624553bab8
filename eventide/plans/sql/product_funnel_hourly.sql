-- View, click, cart and purchase events per UTC hour and product category, with view-to-purchase conversion.
WITH rows AS (
    SELECT make_timestamp(("time" - (("time" % 3600000) + 3600000) % 3600000) * 1000) AS hour,
           product.category AS category, event
    FROM app_events
    WHERE "time" IS NOT NULL AND product IS NOT NULL
), counts AS (
    SELECT hour, category,
           count(*) FILTER (WHERE event = 'view') AS views,
           count(*) FILTER (WHERE event = 'click') AS clicks,
           count(*) FILTER (WHERE event = 'cart') AS carts,
           count(*) FILTER (WHERE event = 'purchase') AS purchases
    FROM rows GROUP BY hour, category
)
SELECT hour, category, views, clicks, carts, purchases,
       CASE WHEN views > 0 THEN purchases / views END AS conversion
FROM counts
WHERE views + clicks + carts + purchases > 0
