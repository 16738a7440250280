-- Stored form of the enriched events: payload rounded half-even to an integer.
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
SELECT c.user_id, m.name AS movie_name, m.year AS movie_year, m.score AS movie_score,
       c.event_type, CAST(round_even(c.event_payload, 0) AS INTEGER) AS event_payload, c."timestamp"
FROM clean c JOIN movies m ON m.id = c.movie_id
