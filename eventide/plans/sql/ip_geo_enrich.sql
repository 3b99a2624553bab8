-- Every app event with province and city resolved from its IP.
WITH geo AS (
    SELECT ip,
           CASE WHEN status = '1' AND province IS NOT NULL AND province NOT IN ('', '[]') THEN province END AS gp,
           CASE WHEN status = '1' AND city IS NOT NULL AND city NOT IN ('', '[]') THEN city END AS gc
    FROM ip_locations
)
SELECT e.seq, e.ip, coalesce(g.gp, e.province) AS province, coalesce(g.gc, e.city) AS city
FROM app_events e LEFT JOIN geo g ON e.ip = g.ip
