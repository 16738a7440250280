-- Full history rows occurring at least twice.
SELECT user_id, movie_id, event_type, event_payload, "timestamp", count(*) AS copies
FROM movie_events
GROUP BY ALL
HAVING count(*) > 1
