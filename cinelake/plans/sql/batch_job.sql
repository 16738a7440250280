-- Rows held by each of the three batch tables after a run.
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
SELECT 'alljoined_batch' AS table_name, (SELECT count(*) FROM clean c JOIN movies m ON m.id = c.movie_id) AS row_count
UNION ALL
SELECT 'usergrouped_batch', (SELECT count(*) FROM (SELECT DISTINCT user_id, event_type FROM clean))
UNION ALL
SELECT 'moviegrouped_batch', (SELECT count(*) FROM (SELECT DISTINCT movie_id, event_type FROM clean) a JOIN movies m ON m.id = a.movie_id)
