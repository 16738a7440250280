-- Each user's current rating of each movie: latest time, then higher rating.
WITH ratings AS (
    SELECT user_id, movie_id, "timestamp", CAST(event_payload AS DOUBLE) AS rating
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'rate' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 10
)
SELECT user_id, movie_id, max({'t': "timestamp", 'r': rating}).r AS rating, max("timestamp") AS rated_at, count(*) AS ratings
FROM ratings GROUP BY user_id, movie_id
