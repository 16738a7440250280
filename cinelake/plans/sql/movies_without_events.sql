-- Catalogue ids no event refers to, with their stored row counts.
SELECT id, count(*) AS title_count
FROM movies
WHERE id NOT IN (SELECT movie_id FROM movie_events WHERE movie_id IS NOT NULL)
GROUP BY id
