-- Mean payload per exact event type over all raw rows, rounded half-even to one decimal.
SELECT event_type, round_even(avg(event_payload), 1) AS mean_payload
FROM movie_events
GROUP BY event_type
