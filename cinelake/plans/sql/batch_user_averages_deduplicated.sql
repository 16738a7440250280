-- Per-user averages when repeats are collapsed before the type means.
WITH dedup AS (
    SELECT user_id, movie_id, event_type, event_payload, min("timestamp") AS "timestamp"
    FROM movie_events GROUP BY user_id, movie_id, event_type, event_payload
),
means AS (
    SELECT event_type, round_even(avg(event_payload), 1) AS mean_payload
    FROM dedup WHERE event_type IN ('watch', 'rate') GROUP BY event_type
),
clean AS (
    SELECT d.user_id, d.event_type,
           CASE WHEN d.event_type IN ('watch', 'rate')
                THEN coalesce(CAST(d.event_payload AS DOUBLE), m.mean_payload) END AS event_payload
    FROM dedup d LEFT JOIN means m ON d.event_type = m.event_type
    WHERE d.user_id IS NOT NULL AND d.movie_id IS NOT NULL
)
SELECT user_id, event_type, avg(event_payload) AS avg_payload FROM clean GROUP BY user_id, event_type
