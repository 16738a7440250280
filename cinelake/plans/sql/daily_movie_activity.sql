-- Per UTC date, movie and exact type: rows, distinct users and mean stored payload.
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, movie_id, event_type,
       count(*) AS events, count(DISTINCT user_id) AS users, avg(event_payload) AS avg_payload
FROM movie_events
WHERE movie_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
