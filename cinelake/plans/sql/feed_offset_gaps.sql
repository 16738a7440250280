-- Runs of missing offsets inside each partition's offset range.
WITH o AS (SELECT DISTINCT record_partition, record_offset FROM event_feed),
     p AS (SELECT record_partition, record_offset,
                  lag(record_offset) OVER (PARTITION BY record_partition ORDER BY record_offset) AS prev FROM o)
SELECT record_partition, prev + 1 AS gap_start, record_offset - 1 AS gap_end, record_offset - prev - 1 AS missing
FROM p WHERE record_offset - prev > 1
