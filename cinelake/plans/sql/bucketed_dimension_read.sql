-- The stored catalogue: every catalogue row exactly once.
SELECT id, name, year, score, language FROM movies
