-- Watch and rate counts and mean cleaned payloads per catalogue language.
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
SELECT m.language,
       count(*) FILTER (WHERE c.event_type = 'watch') AS watch_events,
       avg(c.event_payload) FILTER (WHERE c.event_type = 'watch') AS avg_watch,
       count(*) FILTER (WHERE c.event_type = 'rate') AS rate_events,
       avg(c.event_payload) FILTER (WHERE c.event_type = 'rate') AS avg_rating
FROM clean c JOIN movies m ON m.id = c.movie_id
GROUP BY m.language
