-- Every history row with the first quality check it fails (NULL when valid).
SELECT user_id, movie_id, event_type, event_payload, "timestamp",
       CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN movie_id IS NULL THEN 'null_movie_id'
            WHEN event_type IS NULL OR event_type NOT IN ('watch', 'rate') THEN 'unknown_event_type'
            WHEN "timestamp" IS NULL THEN 'null_timestamp'
            WHEN event_payload IS NOT NULL AND NOT (event_payload = floor(event_payload) AND event_payload >= 1
                 AND event_payload <= CASE WHEN event_type = 'watch' THEN 100 ELSE 10 END) THEN 'payload_out_of_range'
            WHEN movie_id NOT IN (SELECT id FROM movies WHERE id IS NOT NULL) THEN 'unknown_movie'
       END AS reason
FROM movie_events
