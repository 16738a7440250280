-- Active cohort members per (first-seen date, days since).
WITH a AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM movie_events
    WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),
c AS (SELECT user_id, min(d) AS cohort_date FROM a GROUP BY user_id),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date)
SELECT c.cohort_date, CAST(a.d - c.cohort_date AS INTEGER) AS day_offset, count(*) AS active_users, s.cohort_size
FROM a JOIN c USING (user_id) JOIN s USING (cohort_date)
GROUP BY c.cohort_date, a.d - c.cohort_date, s.cohort_size
