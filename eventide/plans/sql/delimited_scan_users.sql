-- Typed name,age rows of the well-formed lines.
WITH split AS (
    SELECT line_id, CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM user_lines
), parsed AS (
    SELECT line_id, len(f) AS nf, f[1] AS name,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age
    FROM split
), kept AS (
    SELECT line_id, name, age FROM parsed WHERE nf >= 2 AND age IS NOT NULL
)
SELECT line_id, name, age FROM kept
