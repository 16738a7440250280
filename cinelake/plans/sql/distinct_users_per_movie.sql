-- Distinct users per movie and exact type.
SELECT movie_id, event_type, count(DISTINCT user_id) AS users
FROM movie_events
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY movie_id, event_type
