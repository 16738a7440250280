-- Hundred users with most rows (ties: smaller id) and their share of rows with a user.
WITH counts AS (
    SELECT user_id, count(*) AS events FROM movie_events WHERE user_id IS NOT NULL GROUP BY user_id
),
ranked AS (
    SELECT user_id, events, row_number() OVER (ORDER BY events DESC, user_id) AS rank,
           events / sum(events) OVER () AS share
    FROM counts
)
SELECT CAST(rank AS INTEGER) AS rank, user_id, events, share FROM ranked WHERE rank <= 100
