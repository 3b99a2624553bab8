-- Raw comma tokens of every topic value; blank values give the token 'none'.
WITH v AS (
    SELECT topic, "partition", "offset", decode(value) AS v FROM topic_records WHERE value IS NOT NULL
), split AS (
    SELECT topic, "partition", "offset",
           CASE WHEN regexp_matches(v, '^[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') THEN ['none'] ELSE CASE WHEN regexp_matches(v, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(v, ',+$', ''), ',') END END AS f
    FROM v
)
SELECT topic, "partition", "offset", CAST(unnest(range(len(f))) AS INTEGER) AS pos, unnest(f) AS token FROM split
