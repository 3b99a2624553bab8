-- Startup events by province resolved from the IP, and raw nu.
WITH geo AS (
    SELECT ip,
           CASE WHEN status = '1' AND province IS NOT NULL AND province NOT IN ('', '[]') THEN province END AS gp
    FROM ip_locations
)
SELECT coalesce(g.gp, e.province) AS province, e.nu, count(*) AS cnt
FROM app_events e LEFT JOIN geo g ON e.ip = g.ip
WHERE e.event = 'startup'
GROUP BY ALL
