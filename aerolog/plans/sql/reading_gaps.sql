-- Silences over 900 s between consecutive distinct seconds of a node.
WITH s AS (SELECT DISTINCT node, created_at FROM readings),
p AS (SELECT node, lag(created_at) OVER (PARTITION BY node ORDER BY created_at) AS gap_start, created_at AS gap_end FROM s)
SELECT node, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch(gap_end) - epoch(gap_start) > 900
