-- Pearson correlation of critic score and mean user rating per catalogue language.
WITH ratings AS (
    SELECT user_id, movie_id, "timestamp", CAST(event_payload AS DOUBLE) AS rating
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'rate' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 10
),
means AS (SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id),
points AS (
    SELECT m.language, CAST(m.score AS DOUBLE) AS score, r.avg_rating
    FROM movies m JOIN means r ON r.movie_id = m.id WHERE m.score IS NOT NULL
)
SELECT language, count(*) AS movies,
       CASE WHEN count(*) >= 2 AND var_pop(score) > 0 AND var_pop(avg_rating) > 0
            THEN corr(score, avg_rating) END AS correlation
FROM points GROUP BY language
