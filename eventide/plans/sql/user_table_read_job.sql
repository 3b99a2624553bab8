-- Every user row exactly once.
SELECT id, name, age FROM users
