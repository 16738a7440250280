-- Per movie the ten movies most often watched in the viewer's next later second with a watch.
WITH watches AS (
    SELECT DISTINCT user_id, movie_id, "timestamp" AS second FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL AND event_type = 'watch'
),
steps AS (
    SELECT user_id, second, lead(second) OVER (PARTITION BY user_id ORDER BY second) AS next_second
    FROM (SELECT DISTINCT user_id, second FROM watches)
),
counts AS (
    SELECT a.movie_id, b.movie_id AS next_movie_id, count(*) AS transitions
    FROM steps s
    JOIN watches a ON a.user_id = s.user_id AND a.second = s.second
    JOIN watches b ON b.user_id = s.user_id AND b.second = s.next_second AND b.movie_id <> a.movie_id
    GROUP BY ALL
)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY transitions DESC, next_movie_id) AS INTEGER) AS rank,
       next_movie_id, transitions,
       transitions / sum(transitions) OVER (PARTITION BY movie_id) AS share
FROM counts
QUALIFY rank <= 10
