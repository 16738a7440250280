-- Weekly rows per movie (weeks from Monday, UTC) with the preceding week's count and the change.
WITH w AS (
    SELECT movie_id, CAST(date_trunc('week', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS week_start, count(*) AS events
    FROM movie_events WHERE movie_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT a.movie_id, a.week_start, a.events, coalesce(b.events, 0) AS prev_events, a.events - coalesce(b.events, 0) AS change
FROM w a LEFT JOIN w b ON b.movie_id = a.movie_id AND b.week_start = a.week_start - INTERVAL 7 DAY
