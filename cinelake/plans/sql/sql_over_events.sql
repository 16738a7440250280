-- Watches and their mean payload for each UTC hour of the day.
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS events, avg(CAST(event_payload AS DOUBLE)) AS mean_payload
FROM movie_events WHERE event_type = 'watch' GROUP BY 1
