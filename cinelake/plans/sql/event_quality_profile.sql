-- Rows failing each data-quality check.
WITH e AS (
    SELECT *, movie_id IN (SELECT id FROM movies WHERE id IS NOT NULL) AS known_movie FROM movie_events
),
c AS (
    SELECT
        count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
        count(*) FILTER (WHERE movie_id IS NULL) AS null_movie_id,
        count(*) FILTER (WHERE event_type IS NULL) AS null_event_type,
        count(*) FILTER (WHERE event_payload IS NULL) AS null_payload,
        count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
        count(*) FILTER (WHERE event_type IS NOT NULL AND event_type NOT IN ('watch', 'rate')) AS unknown_event_type,
        count(*) FILTER (WHERE event_payload IS NOT NULL AND event_type IN ('watch', 'rate') AND NOT (
            event_payload = floor(event_payload) AND event_payload >= 1
            AND event_payload <= CASE WHEN event_type = 'watch' THEN 100 ELSE 10 END)) AS payload_out_of_range,
        count(*) FILTER (WHERE movie_id IS NOT NULL AND NOT known_movie) AS unknown_movie,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, event_type, event_payload, "timestamp" FROM movie_events)) AS repeated_row
    FROM e
)
SELECT 'null_user_id' AS "check", null_user_id AS failing FROM c
UNION ALL SELECT 'null_movie_id', null_movie_id FROM c
UNION ALL SELECT 'null_event_type', null_event_type FROM c
UNION ALL SELECT 'null_payload', null_payload FROM c
UNION ALL SELECT 'null_timestamp', null_timestamp FROM c
UNION ALL SELECT 'unknown_event_type', unknown_event_type FROM c
UNION ALL SELECT 'payload_out_of_range', payload_out_of_range FROM c
UNION ALL SELECT 'unknown_movie', unknown_movie FROM c
UNION ALL SELECT 'repeated_row', repeated_row FROM c
