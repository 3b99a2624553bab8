-- Valid addresses of app events that the location table can't place.
WITH e AS (
    SELECT DISTINCT seq, trim(ip, ' ') AS ip FROM app_events
), v AS (
    SELECT ip FROM e WHERE regexp_full_match(ip, '(0|[1-9][0-9]{0,2})([.](0|[1-9][0-9]{0,2})){3}')
    AND list_max(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS INTEGER))) <= 255
)
SELECT v.ip,
       CASE WHEN l.ip IS NULL THEN 'missing' WHEN l.status <> '1' THEN 'failed' ELSE 'no province' END AS reason,
       count(*) AS events
FROM v LEFT JOIN ip_locations l ON l.ip = v.ip
WHERE l.ip IS NULL OR l.status <> '1' OR l.province IS NULL OR l.province IN ('', '[]')
GROUP BY ALL
