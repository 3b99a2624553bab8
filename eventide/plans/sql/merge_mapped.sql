-- File lines suffixed 'map1' merged with topic values suffixed 'map2'.
SELECT 1 AS source, line_id AS id, NULL::VARCHAR AS topic, NULL::INTEGER AS "partition", line || 'map1' AS text
FROM text_lines
UNION ALL
SELECT 2, "offset", topic, "partition", decode(value) || 'map2' FROM topic_records
