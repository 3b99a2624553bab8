-- Typed traffic rows of the well-formed lines.
WITH split AS (
    SELECT line_id, CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM traffic_lines
), parsed AS (
    SELECT line_id, len(f) AS nf, f[1] AS "dateStr", f[2] AS url,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS num
    FROM split
), kept AS (
    SELECT * FROM parsed WHERE nf >= 3 AND num IS NOT NULL
)
SELECT line_id, "dateStr", url, num FROM kept
