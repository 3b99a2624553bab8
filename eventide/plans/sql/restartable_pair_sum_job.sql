-- Totals per trimmed lowercased key of key,int lines.
WITH split AS (
    SELECT line, CASE WHEN regexp_matches(lower(line), '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(lower(line), ',+$', ''), ',') END AS f FROM pair_lines
), parsed AS (
    SELECT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS value,
           len(f) AS nf, regexp_matches(line, '^[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') AS blank
    FROM split
)
SELECT key, sum(value)::BIGINT AS total FROM parsed WHERE NOT blank AND nf >= 2 AND value IS NOT NULL GROUP BY key
