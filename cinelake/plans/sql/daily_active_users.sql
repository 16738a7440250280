-- Distinct active users and rows per UTC date.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       count(DISTINCT user_id) AS active_users, count(*) AS events
FROM movie_events
WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
