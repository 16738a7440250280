-- Stored per-movie averages with catalogue attributes, mean rounded half-even to an integer.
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
),
agg AS (SELECT movie_id, event_type, avg(event_payload) AS avg_payload FROM clean GROUP BY movie_id, event_type)
SELECT m.name, a.event_type, CAST(round_even(a.avg_payload, 0) AS INTEGER) AS avg_payload, m.score, m.year
FROM agg a JOIN movies m ON m.id = a.movie_id
