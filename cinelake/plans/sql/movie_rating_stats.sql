-- Per movie rating count, mean, sample standard deviation, minimum and maximum.
WITH ratings AS (
    SELECT user_id, movie_id, "timestamp", CAST(event_payload AS DOUBLE) AS rating
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'rate' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 10
)
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY movie_id
