-- For each movie, the ten most cosine-similar movies by users' current ratings.
WITH ratings AS (
    SELECT user_id, movie_id, "timestamp", CAST(event_payload AS DOUBLE) AS rating
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'rate' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 10
),
m AS (
SELECT user_id, movie_id, max({'t': "timestamp", 'r': rating}).r AS rating, max("timestamp") AS rated_at, count(*) AS ratings
FROM ratings GROUP BY user_id, movie_id
),
norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM m GROUP BY movie_id),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, sum(a.rating * b.rating) AS dot, count(*) AS common_users
    FROM m a JOIN m b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
),
s AS (
    SELECT p.movie_id, p.similar_id, p.dot / (na.norm * nb.norm) AS similarity, p.common_users
    FROM pairs p JOIN norms na ON na.movie_id = p.movie_id JOIN norms nb ON nb.movie_id = p.similar_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank FROM s)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity, common_users FROM r WHERE rank <= 10
