-- Per movie id missing from the catalogue: rows, distinct users, first and last time.
SELECT movie_id, count(*) AS events, count(DISTINCT user_id) AS users,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM movie_events
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM movies WHERE id IS NOT NULL)
GROUP BY movie_id
