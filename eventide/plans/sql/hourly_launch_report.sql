-- Startups and distinct devices per UTC hour, os, resolved province and nu.
WITH geo AS (
    SELECT ip,
           CASE WHEN status = '1' AND province IS NOT NULL AND province NOT IN ('', '[]') THEN province END AS gp
    FROM ip_locations
)
SELECT make_timestamp((e."time" - ((e."time" % 3600000) + 3600000) % 3600000) * 1000) AS hour,
       e.os, coalesce(g.gp, e.province) AS province, e.nu,
       count(*) AS launches, count(DISTINCT e.device) AS devices
FROM app_events e LEFT JOIN geo g ON e.ip = g.ip
WHERE e.event = 'startup' AND e."time" IS NOT NULL
GROUP BY ALL
