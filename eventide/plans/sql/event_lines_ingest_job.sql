-- The typed event table built from the valid JSON lines.
WITH obj AS (
    SELECT line_id, file, line FROM event_lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), raw AS (
    SELECT line_id, file,
           line->>'$.device' AS device, line->>'$.deviceType' AS "deviceType", line->>'$.os' AS os,
           line->>'$.event' AS event, line->>'$.net' AS net, line->>'$.channel' AS channel,
           line->>'$.uid' AS uid, line->>'$.ip' AS ip, line->>'$.province' AS province,
           line->>'$.city' AS city, line->>'$.version' AS version,
           coalesce(json_type(line, '$.nu'), 'NULL') AS nu_t, line->>'$.nu' AS nu_s,
           coalesce(json_type(line, '$.time'), 'NULL') AS time_t, line->>'$.time' AS time_s,
           coalesce(json_type(line, '$.product'), 'NULL') AS prod_t,
           line->>'$.product.name' AS pname, line->>'$.product.category' AS pcat
    FROM obj
), typed AS (
    SELECT *,
           CASE WHEN nu_t <> 'NULL' THEN TRY_CAST(nu_s AS INTEGER) END AS nu,
           CASE WHEN time_t <> 'NULL' THEN TRY_CAST(time_s AS BIGINT) END AS "time",
           CASE WHEN prod_t = 'OBJECT' THEN {'name': pname, 'category': pcat} END AS product,
           (nu_t = 'NULL' OR (nu_t IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(nu_s, '-?[0-9]+')
                              AND TRY_CAST(nu_s AS INTEGER) IS NOT NULL))
           AND (time_t = 'NULL' OR (time_t IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(time_s, '-?[0-9]+')
                              AND TRY_CAST(time_s AS BIGINT) IS NOT NULL))
           AND prod_t IN ('OBJECT', 'NULL') AS ok
    FROM raw
), events AS (
    SELECT line_id, file, device, "deviceType", os, event, net, channel, uid, nu, ip, province, city,
           "time", version, product
    FROM typed WHERE ok
)
SELECT line_id, file, device, event, os, nu, "time" FROM events
