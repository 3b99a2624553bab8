-- Each timed line's event time and the watermark in force at its arrival.
WITH split AS (
    SELECT line_id, arrival_ts,
           CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM timed_lines
), parsed AS (
    SELECT line_id, arrival_ts, len(f) AS nf,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS t,
           f[2] AS word,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS n
    FROM split
), kept AS (
    SELECT * FROM parsed WHERE nf >= 3 AND t IS NOT NULL AND n IS NOT NULL
), marked AS (
    SELECT *, max(t) OVER (ORDER BY arrival_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
           t - ((t % 5000) + 5000) % 5000 AS start_ms
    FROM kept
)
SELECT line_id, t AS "time", wm FROM marked
