-- Each usable rating with its user's mean rating and the difference.
WITH ratings AS (
    SELECT user_id, movie_id, "timestamp", CAST(event_payload AS DOUBLE) AS rating
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'rate' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 10
)
SELECT user_id, movie_id, "timestamp", rating,
       avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - avg(rating) OVER (PARTITION BY user_id) AS centered
FROM ratings
