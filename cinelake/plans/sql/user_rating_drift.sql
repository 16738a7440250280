-- Per user rating at two or more times: mean before and after the midpoint of their rating span.
WITH ratings AS (
    SELECT user_id, epoch_us("timestamp") AS us, CAST(event_payload AS DOUBLE) AS rating
    FROM movie_events
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND event_type = 'rate' AND event_payload = floor(event_payload)
      AND event_payload BETWEEN 1 AND 10
),
spans AS (
    SELECT user_id, (min(us) + max(us)) / 2 AS mid FROM ratings GROUP BY user_id HAVING min(us) < max(us)
)
SELECT r.user_id, count(*) AS ratings,
       count(*) FILTER (WHERE r.us < s.mid) AS early_ratings,
       avg(r.rating) FILTER (WHERE r.us < s.mid) AS early_mean,
       count(*) FILTER (WHERE r.us >= s.mid) AS late_ratings,
       avg(r.rating) FILTER (WHERE r.us >= s.mid) AS late_mean,
       avg(r.rating) FILTER (WHERE r.us >= s.mid) - avg(r.rating) FILTER (WHERE r.us < s.mid) AS drift
FROM ratings r JOIN spans s USING (user_id)
GROUP BY r.user_id
