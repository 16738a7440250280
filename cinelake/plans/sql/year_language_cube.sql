-- Mean rating by release year and language with all subtotals.
WITH ratings AS (
    SELECT user_id, movie_id, "timestamp", CAST(event_payload AS DOUBLE) AS rating
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'rate' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 10
)
SELECT m.year, m.language, CAST(grouping(m.year, m.language) AS INTEGER) AS grouping_level,
       count(*) AS ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN movies m ON m.id = r.movie_id
GROUP BY CUBE (m.year, m.language)
