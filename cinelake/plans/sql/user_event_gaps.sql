-- Per distinct (user, second): rows and seconds since the user's previous second.
WITH s AS (
    SELECT user_id, "timestamp", count(*) AS events FROM movie_events
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT user_id, "timestamp", events,
       CAST(epoch("timestamp") - epoch(lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp")) AS BIGINT) AS gap_seconds
FROM s
