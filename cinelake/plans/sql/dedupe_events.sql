-- One row per (user, movie, type, payload), NULLs equal, with the earliest time.
SELECT user_id, movie_id, event_type, event_payload, min("timestamp") AS "timestamp"
FROM movie_events
GROUP BY user_id, movie_id, event_type, event_payload
