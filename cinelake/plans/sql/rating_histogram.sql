-- Per movie, counts of usable ratings 1..10 as columns.
WITH ratings AS (
    SELECT user_id, movie_id, "timestamp", CAST(event_payload AS DOUBLE) AS rating
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'rate' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 10
)
SELECT movie_id,
       count(*) FILTER (WHERE rating = 1) AS r1, count(*) FILTER (WHERE rating = 2) AS r2,
       count(*) FILTER (WHERE rating = 3) AS r3, count(*) FILTER (WHERE rating = 4) AS r4,
       count(*) FILTER (WHERE rating = 5) AS r5, count(*) FILTER (WHERE rating = 6) AS r6,
       count(*) FILTER (WHERE rating = 7) AS r7, count(*) FILTER (WHERE rating = 8) AS r8,
       count(*) FILTER (WHERE rating = 9) AS r9, count(*) FILTER (WHERE rating = 10) AS r10
FROM ratings GROUP BY movie_id
