-- Occurrences of every normalized word over all lines.
WITH split AS (
    SELECT line_id, CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM text_lines WHERE line IS NOT NULL
), toks AS (
    SELECT line_id, unnest(range(len(f))) AS pos, unnest(f) AS tok FROM split
), words AS (
    SELECT line_id, CAST(pos AS INTEGER) AS pos, regexp_replace(lower(tok), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word FROM toks
)
SELECT word, count(*) AS cnt FROM words WHERE NOT regexp_matches(word, '^[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') GROUP BY word
