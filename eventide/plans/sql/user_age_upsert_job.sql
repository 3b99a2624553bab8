-- The user table after applying name,age lines: update by name, else insert.
WITH split AS (
    SELECT line_id, CASE WHEN regexp_matches(line, '^,+$') THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM user_lines
), parsed AS (
    SELECT line_id, len(f) AS nf, f[1] AS name,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age
    FROM split
), kept AS (
    SELECT line_id, name, age FROM parsed WHERE nf >= 2 AND age IS NOT NULL
), last AS (
    SELECT name, arg_max(age, line_id) AS age, min(line_id) AS first_line FROM kept GROUP BY name
), top_id AS (
    SELECT coalesce(max(id), 0) AS mx FROM users
)
SELECT u.id, u.name, coalesce(l.age, u.age) AS age FROM users u LEFT JOIN last l ON u.name = l.name
UNION ALL
SELECT t.mx + 1 + l.first_line, l.name, l.age FROM last l, top_id t
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.name = l.name)
