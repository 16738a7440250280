-- First record, in feed order, of each distinct non-NULL value.
SELECT record_partition, record_offset, broker_ts, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY broker_ts, record_partition, record_offset) AS k
    FROM event_feed WHERE value IS NOT NULL
)
WHERE k = 1
