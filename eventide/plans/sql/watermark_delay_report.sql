-- Per day of arrival: rows that miss windows, and delays under which 99%, 99.9% and all rows count fully.
WITH k AS (
    SELECT "time" AS t, arrival_ts, max("time") OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM app_events
    WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL AND "time" BETWEEN 0 AND 253402300799999
), n AS (
    SELECT CAST(arrival_ts AS DATE) AS day, greatest(0, coalesce(m - (t // 60000 + 1) * 60000 + 2, 0)) AS need FROM k
), r AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY need) AS i, count(*) OVER (PARTITION BY day) AS c FROM n
)
SELECT day, count(*) AS kept, count(*) FILTER (need > 20000) AS missed,
       min(need) FILTER (i * 100 >= c * 99) AS delay_99, min(need) FILTER (i * 1000 >= c * 999) AS delay_999, max(need) AS delay_all
FROM r GROUP BY day
