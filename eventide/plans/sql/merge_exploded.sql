-- File lines split on spaces merged with topic values split on commas.
WITH s1 AS (
    SELECT line_id AS id, CASE WHEN regexp_matches(line, '^ +$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f FROM text_lines WHERE line IS NOT NULL
), s2 AS (
    SELECT "offset" AS id, topic, "partition", CASE WHEN regexp_matches(decode(value), '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(decode(value), ',+$', ''), ',') END AS f
    FROM topic_records WHERE value IS NOT NULL
)
SELECT 1 AS source, id, NULL::VARCHAR AS topic, NULL::INTEGER AS "partition",
       CAST(unnest(range(len(f))) AS INTEGER) AS pos, unnest(f) AS token FROM s1
UNION ALL
SELECT 2, id, topic, "partition", CAST(unnest(range(len(f))) AS INTEGER), unnest(f) FROM s2
