-- Mean of every complete block of 3 values of a key.
WITH split AS (
    SELECT line_id, arrival_ts,
           line IS NULL OR regexp_matches(line, '^[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') AS blank,
           CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM pair_lines
), trimmed AS (
    SELECT line_id, arrival_ts, blank, len(f) AS nf,
           regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS k, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
    FROM split
), pairs AS (
    SELECT line_id, arrival_ts,
           CASE WHEN blank OR nf <> 2 THEN 'none' ELSE k END AS key,
           CASE WHEN blank OR nf <> 2 THEN 1
                WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN TRY_CAST(v AS INTEGER) END AS value
    FROM trimmed
), kept AS (
    SELECT * FROM pairs WHERE value IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY arrival_ts, line_id) AS n FROM kept
)
SELECT key, ((n - 1) // 3)::BIGINT AS block, sum(value) / 3.0 AS avg
FROM numbered GROUP BY key, (n - 1) // 3 HAVING count(*) = 3
