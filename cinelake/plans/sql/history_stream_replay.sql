-- Per-second user averages finalised behind a 20-second watermark over the history replayed as a stream.
WITH rows AS (
    SELECT user_id, event_type, "timestamp", event_payload FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT user_id, event_type, "timestamp", avg(event_payload) AS avg_payload
FROM rows
WHERE "timestamp" <= (SELECT max("timestamp") FROM rows) - INTERVAL 20 SECOND
GROUP BY user_id, event_type, "timestamp"
