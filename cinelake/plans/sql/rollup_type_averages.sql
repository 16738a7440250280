-- Mean cleaned payload and rows per (movie, type), per type, and overall.
WITH means AS (
    SELECT event_type, round_even(avg(event_payload), 1) AS mean_payload
    FROM movie_events
    WHERE event_type IN ('watch', 'rate')
    GROUP BY event_type
),
clean AS (
    SELECT e.user_id, e.movie_id, e.event_type,
           CASE WHEN e.event_type IN ('watch', 'rate')
                THEN coalesce(CAST(e.event_payload AS DOUBLE), m.mean_payload) END AS event_payload,
           e."timestamp"
    FROM movie_events e
    LEFT JOIN means m ON e.event_type = m.event_type
    WHERE e.user_id IS NOT NULL AND e.movie_id IS NOT NULL
)
SELECT CASE grouping(event_type, movie_id) WHEN 0 THEN 'movie_type' WHEN 1 THEN 'type' ELSE 'total' END AS level,
       movie_id, event_type, count(*) AS events, avg(event_payload) AS avg_payload
FROM clean WHERE event_type IN ('watch', 'rate')
GROUP BY ROLLUP (event_type, movie_id)
