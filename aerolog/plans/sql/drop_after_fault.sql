-- Samples not cut off by an earlier error of their boot.
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM samples ORDER BY sample_id), f AS (
    SELECT node, boot_id, min((sampled_at, sample_id)) AS fault FROM s
    WHERE library_status < 0 OR sensor_status < 0 GROUP BY node, boot_id
), kept AS (
    SELECT s.* FROM s LEFT JOIN f ON s.node = f.node AND s.boot_id = f.boot_id
    WHERE f.fault IS NULL OR (s.sampled_at, s.sample_id) < f.fault
)
SELECT sample_id, sampled_at, node, boot_id, iaq_accuracy, library_status, sensor_status FROM kept
