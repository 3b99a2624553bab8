-- The ten words of each UTC day whose use rose most against the day before.
WITH v AS (
    SELECT CAST("timestamp" AS DATE) AS day, unnest(string_split(decode(value), ',')) AS tok FROM topic_records
    WHERE topic IN ('wc-input', 'wc-input-b') AND value IS NOT NULL
), words AS (
    SELECT day, regexp_replace(lower(tok), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM v
), c AS (
    SELECT day, word, count(*) AS cnt FROM words
    WHERE NOT regexp_matches(word, '^[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$')
    GROUP BY day, word
), r AS (
    SELECT c.*, coalesce(b.cnt, 0) AS before FROM c LEFT JOIN c b ON b.word = c.word AND b.day = c.day - 1
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt - before DESC, word) AS INTEGER) AS rnk, word, cnt, before
FROM r WHERE cnt > before
QUALIFY rnk <= 10
