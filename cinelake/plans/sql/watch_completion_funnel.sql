-- Per movie: usable watches and the share reaching 25, 50, 75 and 90 percent watched.
WITH watches AS (
    SELECT movie_id, CAST(event_payload AS DOUBLE) AS watched
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'watch' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 100
)
SELECT movie_id, count(*) AS watches,
       avg(CASE WHEN watched >= 25 THEN 1.0 ELSE 0.0 END) AS reached_25,
       avg(CASE WHEN watched >= 50 THEN 1.0 ELSE 0.0 END) AS reached_50,
       avg(CASE WHEN watched >= 75 THEN 1.0 ELSE 0.0 END) AS reached_75,
       avg(CASE WHEN watched >= 90 THEN 1.0 ELSE 0.0 END) AS reached_90
FROM watches GROUP BY movie_id
