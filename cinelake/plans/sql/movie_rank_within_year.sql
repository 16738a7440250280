-- Dense rank of catalogue movies within release year by mean rating.
WITH ratings AS (
    SELECT user_id, movie_id, "timestamp", CAST(event_payload AS DOUBLE) AS rating
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'rate' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 10
),
means AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS ratings FROM ratings GROUP BY movie_id),
pairs AS (SELECT DISTINCT id, year FROM movies WHERE year IS NOT NULL)
SELECT p.year, m.movie_id, m.avg_rating, m.ratings,
       CAST(dense_rank() OVER (PARTITION BY p.year ORDER BY m.avg_rating DESC) AS INTEGER) AS rank
FROM means m JOIN pairs p ON p.id = m.movie_id
