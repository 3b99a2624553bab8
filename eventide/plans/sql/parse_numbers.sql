-- Integer lines under the untrimmed (blank -> 0) and trimmed (blank -> 1) rules.
WITH parsed AS (
    SELECT line_id, arrival_ts, line,
           line IS NULL OR regexp_matches(line, '^[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*$') AS blank,
           regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
    FROM number_lines
), vals AS (
    SELECT line_id, arrival_ts,
           CASE WHEN blank THEN 0 WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS value0,
           CASE WHEN blank THEN 1 WHEN regexp_full_match(trimmed, '[+-]?[0-9]+') THEN TRY_CAST(trimmed AS INTEGER) END AS value1
    FROM parsed
)
SELECT line_id, value0, value1 FROM vals WHERE value0 IS NOT NULL OR value1 IS NOT NULL
