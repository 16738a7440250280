-- History rows that have both a user id and a movie id.
SELECT user_id, movie_id, event_type, event_payload, "timestamp"
FROM movie_events
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
