-- Sessions per user: rows less than 30 minutes apart share a session.
WITH r AS (
    SELECT user_id, movie_id, "timestamp" FROM movie_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
d AS (SELECT DISTINCT user_id, "timestamp" FROM r),
f AS (
    SELECT user_id, "timestamp",
           CASE WHEN lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") IS NULL
                  OR "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") >= INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS opens
    FROM d
),
g AS (SELECT user_id, "timestamp", sum(opens) OVER (PARTITION BY user_id ORDER BY "timestamp") AS sid FROM f)
SELECT r.user_id, min(r."timestamp") AS session_start, max(r."timestamp") + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT r.movie_id) AS movies
FROM r JOIN g USING (user_id, "timestamp")
GROUP BY r.user_id, g.sid
