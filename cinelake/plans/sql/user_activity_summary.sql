-- One profile row per user.
SELECT user_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) AS events, count(DISTINCT movie_id) AS movies,
       count(*) FILTER (WHERE event_type = 'watch') AS watch_events,
       count(*) FILTER (WHERE event_type = 'rate') AS rate_events,
       avg(event_payload) FILTER (WHERE event_type = 'watch') AS avg_watch,
       avg(event_payload) FILTER (WHERE event_type = 'rate') AS avg_rating
FROM movie_events
WHERE user_id IS NOT NULL
GROUP BY user_id
