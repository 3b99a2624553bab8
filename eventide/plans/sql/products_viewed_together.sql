-- For every product, the three others that most of the same devices have viewed.
WITH v AS (
    SELECT DISTINCT device, product.name AS product
    FROM app_events WHERE event = 'view' AND device IS NOT NULL AND product.name IS NOT NULL
), pairs AS (
    SELECT a.product, b.product AS other, count(*) AS devices
    FROM v a JOIN v b ON a.device = b.device AND a.product <> b.product GROUP BY ALL
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY devices DESC, other) AS rnk, other, devices
FROM pairs QUALIFY rnk <= 3
