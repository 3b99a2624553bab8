-- Count per raw token over both word topics.
WITH v AS (
    SELECT decode(value) AS v FROM topic_records
    WHERE topic IN ('wc-input', 'wc-input-b') AND value IS NOT NULL
), split AS (
    SELECT CASE WHEN regexp_matches(v, '^[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') THEN ['none'] ELSE CASE WHEN regexp_matches(v, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(v, ',+$', ''), ',') END END AS f FROM v
), toks AS (
    SELECT unnest(f) AS token FROM split
)
SELECT token, count(*) AS cnt FROM toks GROUP BY token
