-- Ten movies with most watch rows (ties: smaller id) and their smallest stored title.
WITH counts AS (
    SELECT movie_id, count(*) AS watches FROM movie_events
    WHERE event_type = 'watch' AND movie_id IS NOT NULL GROUP BY movie_id
),
top AS (
    SELECT movie_id, watches, row_number() OVER (ORDER BY watches DESC, movie_id) AS rank FROM counts
)
SELECT CAST(t.rank AS INTEGER) AS rank, t.movie_id, t.watches,
       (SELECT min(name) FROM movies m WHERE m.id = t.movie_id) AS title
FROM top t WHERE t.rank <= 10
