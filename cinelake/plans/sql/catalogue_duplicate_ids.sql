-- Catalogue ids stored more than once and whether their copies differ.
WITH s AS (SELECT id, count(*) AS stored_rows FROM movies GROUP BY id),
     d AS (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM movies) GROUP BY id)
SELECT s.id, s.stored_rows, d.distinct_rows, d.distinct_rows > 1 AS conflicting
FROM s JOIN d ON s.id IS NOT DISTINCT FROM d.id
WHERE s.stored_rows > 1
