-- Keyed sum per session of arrival time closed by a 3-second gap (exactly 3 s merges).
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
), g AS (
    SELECT *, CASE WHEN lag(arrival_ts) OVER w IS NULL
                     OR epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER w) > 3000000 THEN 1 ELSE 0 END AS nw
    FROM kept WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, line_id)
), s AS (
    SELECT *, sum(nw) OVER (PARTITION BY key ORDER BY arrival_ts, line_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT key, make_timestamp(min(epoch_us(arrival_ts))) AS window_start,
       make_timestamp(max(epoch_us(arrival_ts)) + 3000000) AS window_end, sum(value)::BIGINT AS total
FROM s GROUP BY key, sid
